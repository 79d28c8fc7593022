-- same as: dictionary_word_count
-- The maintained result equals its batch counterpart once all input has arrived.
