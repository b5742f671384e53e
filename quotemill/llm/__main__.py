"""Write the whole result of a ready-made corpus query as Parquet, or export a corpus as files."""

from argparse import ArgumentParser
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import SparkSession

from quotemill.llm import exports
from quotemill.llm.queries import QUERIES
from quotemill.session import build_session


def main(arguments: Sequence[str] | None = None) -> None:
    """Parse the command line and run the query or export that it names."""
    options = vars(_build_parser().parse_args(arguments))
    job = options.pop("job")
    job(build_session(), **options)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser("python -m quotemill.llm", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(described: Callable, job: Callable | None = None) -> ArgumentParser:
        summary = described.__doc__.splitlines()[0].replace("%", "%%")
        command = commands.add_parser(described.__name__, help=summary)
        command.add_argument("data_dir", help="folder of the input tables")
        command.add_argument("output", help="new folder for the result")
        command.set_defaults(job=job or described)
        return command

    for query in QUERIES:
        add(query, partial(_write_result, query))
    add(exports.export_ledger)
    add(exports.export_archives)
    add(exports.export_shards).add_argument("--n-shards", type=int, default=24)
    tokens = add(exports.export_tokens)
    tokens.add_argument("--vocabulary", required=True, help="a .tiktoken file")
    tokens.add_argument(
        "--key", default="epoch-0", help="picks the order of the sequences"
    )
    tokens.add_argument("--sequence-length", type=int, default=2048)
    return parser


def _write_result(
    query: Callable, spark: SparkSession, data_dir: str, output: str
) -> None:
    query(spark, data_dir).write.parquet(output)


if __name__ == "__main__":
    main()
