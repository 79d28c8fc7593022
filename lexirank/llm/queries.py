"""The training-data operators applied to a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexirank.llm.knn import top_k_inner_product
from lexirank.llm.licenses import file_licenses
from lexirank.llm.line_dedup import remove_repeated_lines
from lexirank.llm.ngram_join import ngram_jaccard_join
from lexirank.llm.packing import pack_documents
from lexirank.llm.passages import remove_repeated_passages
from lexirank.llm.phrases import collocations
from lexirank.llm.pieces import encode_pieces
from lexirank.llm.quality import quality_rules
from lexirank.llm.surrogates import replace_personal_data
from lexirank.llm.tables import documents, labels
from lexirank.llm.token_output import read_token_files, write_token_files
from lexirank.llm.tokens import tokenizer_path
from lexirank.llm.toxicity import fit, score
from lexirank.session import new_folder, table_path

# Production runs pass their own secret to replace_personal_data.
SURROGATE_KEY = "lexirank"


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's near-duplicate group: five-word shingles, Jaccard 0.8 or more."""
    return ngram_jaccard_join(documents(spark, tables_dir))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every document stands in sequences of 1024 tokens."""
    pieces = pack_documents(documents(spark, tables_dir), tokenizer_path("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def token_id_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position, length and checksum of every document in the written token-id files."""
    path = new_folder(spark, "token-files")
    write_token_files(documents(spark, tables_dir), path, tokenizer_path("byte_bpe_50k.json"), end_id=2)
    return read_token_files(spark, path).select(
        "doc_id", "start", (F.length("ids") / 4).cast("bigint").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 closest other embeddings of every twentieth one, by whole-number inner product."""
    vectors = spark.read.schema("vec_id bigint, embedding array<float>").parquet(table_path(tables_dir, "embeddings"))
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = vectors.where(F.coalesce(usable, F.lit(False))).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(64 * x.cast("double"))).alias("vector"))
    return top_k_inner_product(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facts and verdict for every document, with labelled good ones as the trusted sample."""
    trusted = labels(spark, tables_dir).where("quality = 1")
    return quality_rules(documents(spark, tables_dir), trusted).select("doc_id", "quality.*")


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that match an earlier line of the corpus."""
    return remove_repeated_lines(documents(spark, tables_dir)).select("doc_id", "text", "removed_lines")


def documents_with_surrogates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its personal data replaced."""
    return replace_personal_data(documents(spark, tables_dir), SURROGATE_KEY).select("doc_id", "text", "replaced")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document; a third of the ids is held out from learning."""
    docs = documents(spark, tables_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    weights = fit(docs, labels(spark, tables_dir).where(~held_out))
    return score(docs, weights).select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
                                       (F.col("score") >= 0.7).cast("int").alias("predicted"))


def sentence_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Piece ids of every document, counted and checked, and a hash of the text they decode to."""
    model = tokenizer_path("piece_bpe_32k.model")
    decoded = encode_pieces(documents(spark, tables_dir), model, decoded=True)
    return decoded.select("doc_id", (F.length("ids") / 4).cast("bigint").alias("n_pieces"),
                          F.crc32("ids").alias("ids_crc32"), F.md5("text").alias("text_md5"))


def documents_without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts of every document and a hash of what stays without passages of 20 words seen earlier."""
    cleaned = remove_repeated_passages(documents(spark, tables_dir).select("doc_id", "text"), window=20)
    return cleaned.select("doc_id", "n_words", F.col("removed_words").alias("n_removed"),
                          F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 most cohesive phrases of two or three words of each language."""
    return collocations(documents(spark, tables_dir))


def source_file_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licence of every source file, its own or that of the nearest licence file above it."""
    files = spark.read.schema("file_id bigint, repo string, path string, text string").parquet(table_path(tables_dir, "source_files"))
    return (files.select("file_id", "repo", "path").join(file_licenses(files), ["repo", "path"])
            .select("file_id", "repo", "path", "license", "similarity", "stated_in"))
