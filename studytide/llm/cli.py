"""Run one corpus job from the command line: it reads ``--input`` and writes the new folder ``--output``."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from os.path import abspath
from urllib.parse import urlsplit

from pyspark.sql import SparkSession

from studytide.llm.chat import format_conversations
from studytide.llm.decontamination import Matching, decontaminate, find_leaks
from studytide.llm.fixity import MerkleTree, find_replica_mismatches
from studytide.llm.minhash import MinMaxHash
from studytide.llm.mixing import Recipe, mix_sources, plan_mix
from studytide.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from studytide.llm.quality_ranking import drop_low_quality, score_quality
from studytide.llm.quality_rules import drop_by_rules, judge_by_rules
from studytide.llm.sharding import Layout, write_shards
from studytide.llm.token_store import write_tokens
from studytide.llm.toxicity import THRESHOLD, drop_toxic, score_toxicity, train_chain
from studytide.llm.warc import write_warc
from studytide.session import build_session
from studytide.sources.files import scratch_scope

_AddCommand = Callable[..., ArgumentParser]


def quality(spark: SparkSession, options: Namespace) -> None:
    """Keep the documents that a ranker trained on labels passes."""
    job = score_quality if options.report else drop_low_quality
    job(
        spark.read.parquet(options.input), spark.read.parquet(options.labels)
    ).write.parquet(options.output)


def rules(spark: SparkSession, options: Namespace) -> None:
    """Keep the documents that the weighed votes of the quality rules pass; needs no labels."""
    job = judge_by_rules if options.report else drop_by_rules
    job(
        spark.read.parquet(options.input), min_probability=options.min_probability
    ).write.parquet(options.output)


def toxicity(spark: SparkSession, options: Namespace) -> None:
    """Drop the documents that a classifier chain trained on labels flags."""
    job = score_toxicity if options.report else drop_toxic
    docs = spark.read.parquet(options.input)
    chain = train_chain(docs, spark.read.parquet(options.labels), options.categories)
    job(docs, chain, options.threshold).write.parquet(options.output)


def duplicates(spark: SparkSession, options: Namespace) -> None:
    """Keep one document of each group of near duplicates."""
    job = find_near_duplicates if options.report else drop_near_duplicates
    job(
        spark.read.parquet(options.input), MinMaxHash(options.width, options.percent)
    ).write.parquet(options.output)


def leaks(spark: SparkSession, options: Namespace) -> None:
    """Drop the documents that hold a benchmark item."""
    job = find_leaks if options.report else decontaminate
    benchmark = spark.read.parquet(options.benchmark)
    matching = Matching(similarity=options.similarity)
    job(spark.read.parquet(options.input), benchmark, matching).write.parquet(
        options.output
    )


def mix(spark: SparkSession, options: Namespace) -> None:
    """Leave out or repeat documents until each source has its share of the words."""
    job = plan_mix if options.report else mix_sources
    recipe = Recipe(
        dict(options.weights), options.budget, options.max_epochs, options.seed
    )
    job(spark.read.parquet(options.input), recipe).write.parquet(options.output)


def shard(spark: SparkSession, options: Namespace) -> None:
    """Shuffle the documents into shards of near-equal bytes."""
    write_shards(
        spark.read.parquet(options.input),
        options.output,
        Layout(options.shards, seed=options.seed),
    )


def chat(spark: SparkSession, options: Namespace) -> None:
    """Render conversations as training text with a loss mask."""
    turns = spark.read.parquet(options.input)
    format_conversations(turns, trained_role=options.trained_role).write.parquet(
        options.output
    )


def tokenize(spark: SparkSession, options: Namespace) -> None:
    """Encode the documents into a token store."""
    write_tokens(
        spark.read.parquet(options.input),
        options.output,
        options.tokenizer,
        options.end_id,
    )


def archive(spark: SparkSession, options: Namespace) -> None:
    """Write pages as WARC files."""
    write_warc(spark.read.parquet(options.input), options.output, options.captured)


def seal(spark: SparkSession, options: Namespace) -> None:
    """Build the Merkle tree of a folder of WARC files."""
    MerkleTree.build(spark, options.input, options.output)


def audit(spark: SparkSession, options: Namespace) -> None:
    """List the records in which a replica's Merkle tree differs from the original's."""
    find_replica_mismatches(
        MerkleTree(spark, options.input), MerkleTree(spark, options.replica)
    ).write.parquet(options.output)


def _location(path: str) -> str:
    """A path that means the same to every task, whatever its working directory."""
    return path if urlsplit(path).scheme else abspath(path)


def _source_weight(argument: str) -> tuple[str, float]:
    source, weight = argument.rsplit("=", 1)
    return source, float(weight)


def _utc_time(argument: str) -> datetime:
    time = datetime.fromisoformat(argument)
    return time.astimezone(UTC) if time.tzinfo else time


def _add_option(
    command: ArgumentParser, flag: str, default: int | float | str, meaning: str
) -> None:
    command.add_argument(
        flag,
        type=type(default),
        default=default,
        help=f"{meaning} (default: %(default)s)",
    )


def _add_selection_commands(add: _AddCommand) -> None:
    add(quality, reports=True).add_argument(
        "--labels", type=_location, required=True, help="table of doc_id, quality"
    )
    _add_option(
        add(rules, reports=True), "--min-probability", 0.5, "least chance of being good"
    )

    command = add(toxicity, reports=True)
    command.add_argument(
        "--labels",
        type=_location,
        required=True,
        help="table of doc_id and 0 or 1 per category",
    )
    command.add_argument(
        "--categories",
        nargs="+",
        required=True,
        help="label columns, in the order of the chain",
    )
    _add_option(
        command, "--threshold", THRESHOLD, "probability from which a text is flagged"
    )

    command = add(duplicates, reports=True)
    _add_option(command, "--width", MinMaxHash.width, "words per shingle")
    _add_option(
        command, "--percent", MinMaxHash.percent, "least overlap of two shingle sets"
    )

    command = add(leaks, reports=True)
    command.add_argument(
        "--benchmark", type=_location, required=True, help="table of item_id, text"
    )
    _add_option(
        command,
        "--similarity",
        Matching.similarity,
        "least weighted overlap of a window and an item",
    )

    command = add(mix, reports=True)
    command.add_argument(
        "--weights",
        type=_source_weight,
        nargs="+",
        required=True,
        metavar="SOURCE=WEIGHT",
    )
    _add_option(
        command,
        "--budget",
        Recipe.budget,
        "words of the mix, as a multiple of the corpus",
    )
    _add_option(
        command,
        "--max-epochs",
        Recipe.max_epochs,
        "most that a source gives, as a multiple of its words",
    )
    _add_option(command, "--seed", Recipe.seed, "chooses the draw")


def _add_writing_commands(add: _AddCommand) -> None:
    command = add(shard)
    command.add_argument("--shards", type=int, required=True)
    _add_option(command, "--seed", Layout.seed, "chooses the order")

    _add_option(
        add(chat), "--trained-role", "assistant", "whose texts lie under the loss mask"
    )

    command = add(tokenize)
    command.add_argument(
        "--tokenizer", required=True, help="JSON file of the tokenizers library"
    )
    command.add_argument(
        "--end-id", type=int, required=True, help="id that ends each document"
    )

    add(archive).add_argument(
        "--captured",
        type=_utc_time,
        required=True,
        help="ISO time; UTC if it names no zone",
    )
    add(seal)
    add(audit).add_argument(
        "--replica",
        type=_location,
        required=True,
        help="tree to hold against that in --input",
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="studytide.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add(
        job: Callable[[SparkSession, Namespace], None], reports: bool = False
    ) -> ArgumentParser:
        command = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        command.set_defaults(job=job)
        command.add_argument("--input", type=_location, required=True)
        command.add_argument(
            "--output",
            type=_location,
            required=True,
            help="a new folder; nothing is overwritten",
        )
        if reports:
            command.add_argument(
                "--report",
                action="store_true",
                help="write the findings instead of the documents",
            )
        return command

    _add_selection_commands(add)
    _add_writing_commands(add)
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command, and remove the scratch data that it made."""
    options = _build_parser().parse_args(arguments)
    spark = SparkSession.getActiveSession() or build_session()
    with scratch_scope(spark):
        options.job(spark, options)
