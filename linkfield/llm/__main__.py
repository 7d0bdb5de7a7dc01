"""Run a corpus query over a folder of tables, and write its result as Parquet."""

import argparse

from linkfield.llm import queries
from linkfield.llm.batches import SMALL_BATCH_CONF
from linkfield.session import build_session
from linkfield.storage.folders import Folder
from linkfield.storage.sinks import write_table

QUERIES = (
    queries.benchmark_overlap,
    queries.source_mix,
    queries.page_languages,
    queries.toxicity_scores,
    queries.repeated_passages,
    queries.exact_copies,
    queries.shard_layout,
    queries.url_verdicts,
    queries.near_copies,
    queries.language_model_scores,
)


def main() -> None:
    queries_by_name = {query.__name__: query for query in QUERIES}
    parser = argparse.ArgumentParser(
        prog="python -m linkfield.llm", description=__doc__
    )
    parser.add_argument("query", choices=queries_by_name)
    parser.add_argument("data_dir")
    parser.add_argument("output")
    args = parser.parse_args()
    spark = build_session(f"linkfield {args.query}", SMALL_BATCH_CONF)
    write_table(
        queries_by_name[args.query](spark, args.data_dir), Folder(spark, args.output)
    )


if __name__ == "__main__":
    main()
