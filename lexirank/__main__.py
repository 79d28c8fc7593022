"""Command-line entry: ``python -m lexirank <job> [options]``.

Jobs: word-count, pair-count, dictionary-count, dedup, top-pages-open,
top-pages-closed, top-named-pages, closed-graph, listing-names; over plain text
files: text-word-count, text-named-pages.
"""

from __future__ import annotations

import argparse

from lexirank import jobs
from lexirank.plans import names, ranking, text_files
from lexirank.session import get_session


def main(argv: list[str] | None = None, stop_session: bool = True) -> None:
    parser = argparse.ArgumentParser(prog="lexirank")
    parser.add_argument("job")
    parser.add_argument("--corpus")
    parser.add_argument("--dictionary")
    parser.add_argument("--dump")
    parser.add_argument("--names")
    parser.add_argument("--pages")
    parser.add_argument("--output", required=True)
    parser.add_argument("--side-output")
    parser.add_argument("--ranks")
    parser.add_argument("--k", type=int, default=100)
    parser.add_argument("--rounds", type=int, default=5)
    args = parser.parse_args(argv)
    spark = get_session(f"lexirank-{args.job}")
    if args.job == "word-count":
        jobs.run_word_count(spark, args.corpus, args.output)
    elif args.job == "pair-count":
        jobs.run_word_pair_count(spark, args.corpus, args.output)
    elif args.job == "dictionary-count":
        jobs.run_dictionary_word_count(spark, args.corpus, args.dictionary, args.output)
    elif args.job == "dedup":
        jobs.run_corpus_dedup(spark, args.corpus, args.output)
    elif args.job == "top-pages-open":
        ranking.run_top_pages_open(spark, args.dump, args.output, args.k, args.rounds, args.side_output)
    elif args.job == "top-pages-closed":
        ranking.run_top_pages_closed(spark, args.dump, args.output, args.k, args.rounds,
                                     args.side_output, args.ranks)
    elif args.job == "top-named-pages":
        names.run_top_named_pages(spark, args.dump, args.names, args.output, args.k, args.ranks)
    elif args.job == "ranking-session":
        names.run_ranking_session(spark, args.dump, args.names, args.output, args.ranks or f"{args.output}/ranks", args.k)
    elif args.job == "closed-graph":
        jobs.run_closed_graph(spark, args.dump, f"{args.output}/vertices", f"{args.output}/edges")
    elif args.job == "listing-names":
        jobs.run_listing_names(spark, args.pages, args.output, args.side_output or f"{args.output}-failed")
    elif args.job == "text-word-count":
        text_files.run_text_word_count(spark, args.corpus, args.dictionary, args.output)
    elif args.job == "text-named-pages":
        text_files.run_text_top_named_pages(spark, args.dump, args.names, args.output,
                                            args.side_output or f"{args.output}-malformed", args.k)
    else:
        parser.error(f"unknown job {args.job}")
    if stop_session:
        spark.stop()


if __name__ == "__main__":
    main()
