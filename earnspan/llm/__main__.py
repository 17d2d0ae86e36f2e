"""Run one corpus query on a data folder and write its result as Parquet."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from earnspan.llm import queries
from earnspan.session import get_session

_COMMANDS = (
    queries.page_texts,
    queries.quality_grades,
    queries.quality_verdicts,
    queries.toxicity_scores,
    queries.license_scan,
    queries.near_duplicate_groups,
    queries.embedding_neighbours,
    queries.source_mix,
    queries.packed_pieces,
    queries.shard_placement,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="python -m earnspan.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in _COMMANDS:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__.replace("%", "%%")
        )
        subparser.add_argument(
            "source", help="data folder that holds each table as <table>.parquet"
        )
        subparser.add_argument(
            "target", help="folder to write, which must not exist yet"
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(get_session(), args.source).write.parquet(args.target)


if __name__ == "__main__":
    main()
