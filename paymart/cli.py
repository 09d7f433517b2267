"""The command line: one command per job, for a scheduler or a person to call."""

import argparse
import inspect
import logging
import os
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paymart import rules, schema
from paymart.jobs import compaction
from paymart.jobs.adhoc import StatementError, export_sql
from paymart.jobs.bucketing import bucket_facts
from paymart.jobs.editions import PublishedWarehouse
from paymart.jobs.extract import control_totals, snapshot
from paymart.jobs.gateway_summaries import GatewaySummaries
from paymart.jobs.incremental import Delivery, apply_delivery
from paymart.jobs.journeys import write_journeys
from paymart.jobs.load import ValidatedStore, load_untyped
from paymart.jobs.publish import publish_metrics
from paymart.jobs.refresh import STAGES, refresh_warehouse
from paymart.jobs.refund_merge import RefundFact
from paymart.jobs.settlement import run_settlement
from paymart.jobs.verify import FAILED_SECTION, verify_warehouse
from paymart.jobs.warehouse import Warehouse
from paymart.operators.catalogue import CATALOGUE, compute_metric
from paymart.operators.ledger import Tariff
from paymart.operators.star import FACTS, DerivedStar, Star, load_star
from paymart.plans import all_plans
from paymart.retrieval.chunking import document_chunks
from paymart.retrieval.encoders import (
    DIMENSION,
    DOCUMENT_MODE,
    QUERY_MODE,
    Encoder,
    token_count_encoder,
)
from paymart.retrieval.growth import VectorCollection
from paymart.retrieval.index import TARGET_RECALL
from paymart.retrieval.knowledge import KnowledgeBase, ingest_folder
from paymart.retrieval.latent import LatentModel
from paymart.retrieval.pretrained import onnx_encoder
from paymart.retrieval.questions import retrieve
from paymart.retrieval.search import TOP_K
from paymart.retrieval.store import VectorStore
from paymart.session import (
    SPARK_ERRORS,
    build_session,
    summarize_error,
    create_local_dataframe,
)
from paymart.sources.documents import read_documents
from paymart.sources.jdbc import Database
from paymart.sources.raw import RawZone, TableSource, save
from paymart.sources.workspace import own_intermediates
from paymart.streaming.attempts import AttemptFactStream, GatewayHealthStream
from paymart.streaming.base import read_file_stream
from paymart.streaming.refunds import RefundTotalsStream
from paymart.streaming.transactions import IntentProgressStream, SettlementAccrualStream

# Credentials come from the environment, where a list of processes does not show them.
_CREDENTIALS = {"user": "PAYMART_DB_USER", "password": "PAYMART_DB_PASSWORD"}

_STREAMS = {
    "attempt-fact": AttemptFactStream,
    "gateway-health": GatewayHealthStream,
    "intent-progress": IntentProgressStream,
    "settlement-accrual": SettlementAccrualStream,
    "refund-totals": RefundTotalsStream,
}

# How a plan's parameter of each type is read from the command line.
_PARSERS = {
    str: str,
    str | None: str,
    int: int,
    int | None: int,
    float: float,
    Decimal: Decimal,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    bool: lambda text: text.lower() == "true",
    Sequence[str]: lambda text: text.split(","),
    Sequence[float]: lambda text: [float(number) for number in text.split(",")],
    tuple[date, date]: lambda text: tuple(map(date.fromisoformat, text.split(","))),
}


class JobFailed(Exception):
    """A command did not do its job. The message gives the reason."""


def _parse_assignments(texts: Sequence[str]) -> dict[str, str]:
    if malformed := [text for text in texts if "=" not in text]:
        raise JobFailed(f"expected NAME=VALUE, not {malformed[0]}")
    return dict(text.split("=", 1) for text in texts)


def _parse_plan_arguments(
    plan: Callable[..., DataFrame], assignments: Sequence[str]
) -> dict[str, object]:
    optional = list(inspect.signature(plan).parameters.values())[2:]
    parsers = {
        option.name: _PARSERS[option.annotation]
        for option in optional
        if option.annotation in _PARSERS
    }
    given = _parse_assignments(assignments)
    if unknown := given.keys() - parsers.keys():
        raise JobFailed(
            f"{plan.__name__} takes {', '.join(parsers) or 'no settings'}, not {', '.join(unknown)}"
        )
    return {name: parsers[name](text) for name, text in given.items()}


def _source(spark: SparkSession, location: str) -> TableSource:
    if not location.startswith("jdbc:"):
        return RawZone(spark, location)
    credentials = {
        option: os.environ[name]
        for option, name in _CREDENTIALS.items()
        if name in os.environ
    }
    return Database(spark, location, credentials)


def _load_star_schema(spark: SparkSession, args: argparse.Namespace) -> Star:
    if (published := PublishedWarehouse(spark, args.folder, args.database)).runs():
        return published.open()
    warehouse = Warehouse(spark, args.folder, args.database)
    return warehouse.open() if warehouse.exists() else load_star(spark, args.folder)


def _create_encoder(spark: SparkSession, args: argparse.Namespace) -> Encoder:
    if args.learned:
        return LatentModel.load(spark, args.learned).encoder()
    if args.onnx:
        prefixes = {DOCUMENT_MODE: args.document_prefix, QUERY_MODE: args.query_prefix}
        return onnx_encoder(
            args.onnx[0], *args.onnx, prefixes, dimension=args.dimension
        )
    return token_count_encoder()


def run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a ready-made plan on a folder of tables."""
    plan = all_plans()[args.plan]
    result = plan(spark, args.folder, **_parse_plan_arguments(plan, args.set))
    return save(result, f"{args.save}/{args.plan}") if args.save else result


def extract(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Copy the operational tables from a database or folder into a raw zone."""
    raw = RawZone(spark, args.output)
    tables = [schema.OPERATIONAL_TABLES[name] for name in args.tables]
    snapshot(_source(spark, args.source), raw, tables)
    return control_totals(raw, tables)


def load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load the rows that keep every declared rule, and quarantine the others."""
    return ValidatedStore(spark, args.output).load(RawZone(spark, args.folder))


def load_text(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load CSV files into a table's declared types, and quarantine the rows that do not convert or break a rule."""
    delivery = spark.read.csv(
        args.files, header=True, multiLine=True, escape='"', mode="FAILFAST"
    )
    quarantined = load_untyped(
        delivery, args.table, args.output, args.delivery
    ).quarantined
    return quarantined.groupBy("broken_rules").count()


def deliver(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add new intents, transactions and attempts to a warehouse, and complete the rows that waited for them."""
    warehouse = Warehouse(spark, args.output, args.database)
    apply_delivery(
        warehouse, Delivery.read(RawZone(spark, args.folder)), args.delivery_no
    )


def refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Snapshot the operational tables, build the star schema and verify it; resume if the last run stopped."""
    source = _source(spark, args.source)
    warehouse = Warehouse(spark, args.output, args.database)
    outcome = refresh_warehouse(
        source,
        warehouse,
        tuple(args.calendar),
        args.stop_after,
        resume=not args.start_over,
        file_rows=args.file_rows,
    )
    if outcome.status == "failed":
        raise JobFailed(outcome.reason)
    print(f"{outcome.status}: {outcome.reason}")


def release(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a new edition of the star schema and audit it. Readers get all of it, or keep the last good one."""
    source = DerivedStar(_source(spark, args.source), tuple(args.calendar))
    result = PublishedWarehouse(spark, args.output, args.database).publish(source)
    if result.outcome != "published":
        raise JobFailed(f"{result.outcome} at {result.table}: {result.reason}")
    print(f"run {result.run_no} published")


def compact(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Rewrite a fact's scattered files into few with narrow ranges of days, and show what each month now touches."""
    warehouse = Warehouse(spark, args.folder, args.database)
    return compaction.compact(warehouse, args.fact, args.file_rows).report.orderBy(
        "month"
    )


def bucket(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy the facts into buckets by transaction, for joins between them that need no shuffle."""
    warehouse = Warehouse(spark, args.folder, args.database)
    warehouse.open()
    bucket_facts(warehouse, args.buckets)


def journeys(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write the journey fact of a warehouse, and count the checkouts by the stage that they reached."""
    warehouse = Warehouse(spark, args.folder, args.database)
    warehouse.open()
    return (
        write_journeys(
            _source(spark, args.source).read(schema.PAYMENT_INTENTS), warehouse
        )
        .groupBy("stage")
        .count()
    )


def summarise(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge a delivery of gateway attempts into the daily summaries."""
    attempts = RawZone(spark, args.folder).read(schema.PAYMENT_ATTEMPTS)
    transactions = _source(spark, args.transactions or args.folder).read(
        schema.PAYMENT_TRANSACTIONS
    )
    print(
        f"{GatewaySummaries(spark, args.summaries).add(attempts, transactions, args.delivery_no)} summaries changed"
    )


def gateways(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Give each gateway's success rate, latency and customers for a range of days, from the daily summaries alone."""
    return (
        GatewaySummaries(spark, args.summaries)
        .over([tuple(args.days)])
        .orderBy("gateway_provider")
    )


def verify(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Check a built warehouse and save the test reports."""
    summary = verify_warehouse(
        Warehouse(spark, args.folder, args.database).open(), args.output
    )
    if failures := summary.where(summary.section == FAILED_SECTION).collect():
        raise JobFailed("; ".join(row.item for row in failures))
    return summary


def sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a Spark SQL statement over the star schema and save the answer."""
    return export_sql(
        _load_star_schema(spark, args), args.statement, args.output, args.format
    )


def metric(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Compute a metric of the catalogue for any slice."""
    where = {
        name: values.split(",")
        for name, values in _parse_assignments(args.where).items()
    }
    return compute_metric(_load_star_schema(spark, args), args.name, args.by, where)


def publish(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Compute the whole metric catalogue and publish it as tables."""
    return publish_metrics(_load_star_schema(spark, args), args.output)[
        "headline_metrics"
    ]


def settle(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write the settlement headers and lines of one month or of all."""
    transactions = _source(spark, args.source).read(schema.PAYMENT_TRANSACTIONS)
    return run_settlement(
        transactions, args.output, Tariff(args.fee_rate, args.tax_rate), args.month
    ).headers


def merge_refunds(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge a delivery of refund rows into the stored refund fact."""
    delivery = _source(spark, args.source).read(schema.REFUNDS)
    print(
        f"{RefundFact(spark, args.output).merge(delivery, args.delivery_no)} folders rewritten"
    )


def stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Keep a result current from the Parquet files that arrive in a folder."""
    kind = _STREAMS[args.job]
    if kind is not AttemptFactStream:
        job = kind(spark, args.output)
    elif args.transactions:
        job = AttemptFactStream(spark, args.output, _source(spark, args.transactions))
    else:
        raise JobFailed("attempt-fact needs --transactions")
    job.start(
        read_file_stream(spark, job.table, args.arrivals), args.every
    ).awaitTermination()
    return job.read()


def learn_encoder(spark: SparkSession, args: argparse.Namespace) -> None:
    """Learn an encoder from a folder of Markdown files and save it."""
    model = LatentModel.learn(document_chunks(read_documents(spark, args.documents)))
    model.save(spark, args.output)
    print(f"{model.vectors.shape[1]} dimensions learned")


def ingest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Replace a vector store with a folder of Markdown files, going on past unreadable ones, and account for each."""
    store = VectorStore(spark, args.store, _create_encoder(spark, args))
    return ingest_folder(args.documents, _parse_assignments(args.types), store).orderBy(
        F.desc("status"), "path"
    )


def index(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Build a vector store and its index from a folder of Markdown files, or bring both up to date."""
    documents = read_documents(spark, args.documents, _parse_assignments(args.types))
    base = KnowledgeBase(spark, args.store, _create_encoder(spark, args))
    if base.store.exists():
        return base.refresh(documents).groupBy("document_state").count()
    base.build(documents)
    return base.store.read().groupBy("metadata.document_type").count()


def ask(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Find the chunks of a vector store that best answer some questions, through its index."""
    base = KnowledgeBase(spark, args.store, _create_encoder(spark, args))
    questions = create_local_dataframe(
        spark, enumerate(args.questions, start=1), "case_id bigint, question string"
    )
    if args.exact:
        hits = retrieve(base.store.read(), questions, base.store.encoder, args.hits)
    else:
        hits = base.ask(questions, args.hits, args.probes, args.recall)
    shown = hits.select(
        "case_id", "rank", "similarity", "source", "metadata.heading_path", "text"
    )
    return shown.orderBy("case_id", "rank")


def tune(spark: SparkSession, args: argparse.Namespace) -> None:
    """Find how much of its index a store must search for typical questions, and have `ask` go by that."""
    questions = RawZone(spark, args.folder).read(schema.RETRIEVAL_CASES)
    effort = KnowledgeBase(spark, args.store, _create_encoder(spark, args)).tune(
        questions, args.hits, args.recall
    )
    print(
        effort or "too few questions or chunks to vouch for less than an exact search"
    )


def purge(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Drop the texts and vectors that no chunk of a store has any more, and show what each edition encoded."""
    store = VectorStore(spark, args.store, _create_encoder(spark, args))
    print(f"{store.purge()} vectors dropped")
    return store.history()


def add_vectors(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Add a delivery of vectors to an index, save every vector's neighbours, and report their recall and cost."""
    collection = VectorCollection(spark, args.output, args.dimension, args.key)
    vectors = spark.read.parquet(args.vectors).select(args.key, "embedding")
    collection.deliver(vectors, args.delivery_no, args.hits, args.recall)
    return collection.reports()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="paymart", description="Payment analytics and retrieval on Apache Spark."
    )
    parser.add_argument(
        "--rows", type=int, default=20, help="how many rows of the result to show"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(action, **positionals: str) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            action.__name__.replace("_", "-"),
            help=action.__doc__,
            description=action.__doc__,
        )
        sub.set_defaults(action=action)
        for name, meaning in positionals.items():
            sub.add_argument(name, help=meaning)
        return sub

    def with_database(sub: argparse.ArgumentParser) -> argparse.ArgumentParser:
        sub.add_argument(
            "--database",
            default="paymart",
            help="the catalog database of the warehouse",
        )
        return sub

    def with_encoder(sub: argparse.ArgumentParser) -> argparse.ArgumentParser:
        choice = sub.add_mutually_exclusive_group()
        choice.add_argument(
            "--learned", metavar="FOLDER", help="encode with what learn-encoder saved"
        )
        choice.add_argument(
            "--onnx",
            nargs=2,
            metavar=("MODEL", "TOKENIZER"),
            help="encode with a pretrained model",
        )
        sub.add_argument(
            "--dimension", type=int, default=DIMENSION, help="of the pretrained model"
        )
        sub.add_argument(
            "--document-prefix",
            default="",
            help="what the pretrained model expects before a chunk",
        )
        sub.add_argument(
            "--query-prefix",
            default="",
            help="what the pretrained model expects before a question",
        )
        return sub

    def with_hits(sub: argparse.ArgumentParser) -> argparse.ArgumentParser:
        sub.add_argument("--hits", type=int, default=TOP_K)
        sub.add_argument(
            "--recall",
            type=float,
            default=TARGET_RECALL,
            help="the share of hits that must be true; 1 is exact",
        )
        return sub

    source = "a folder of operational tables, or a JDBC URL"
    star = "a warehouse folder, or a folder of operational tables"

    commands.add_parser(
        "list", help="List the ready-made plans and the metrics."
    ).set_defaults(action=None)

    sub = command(run)
    sub.add_argument(
        "plan", choices=all_plans(), metavar="plan", help="a name from `paymart list`"
    )
    sub.add_argument("folder", help="a folder of operational tables")
    sub.add_argument(
        "--set",
        nargs="+",
        default=[],
        metavar="NAME=VALUE",
        help="the plan's parameters, such as n=3",
    )
    sub.add_argument(
        "--save",
        help="a folder in which to save the whole result under the plan's name",
    )

    sub = command(extract, source=source, output="the raw zone")
    delivered = [table.name for table in schema.PAYMENT_TABLES]
    sub.add_argument(
        "--tables",
        nargs="+",
        choices=schema.OPERATIONAL_TABLES,
        default=delivered,
        metavar="TABLE",
    )

    command(
        load,
        folder="a folder of operational tables",
        output="the folder of the validated store",
    )

    sub = command(
        load_text,
        files="CSV files with a header",
        output="the folder to load into",
        delivery="their name",
    )
    sub.add_argument("table", choices=schema.OPERATIONAL_TABLES, metavar="table")

    sub = with_database(
        command(
            deliver, folder="a folder with the new rows", output="the warehouse folder"
        )
    )
    sub.add_argument("delivery_no", type=int, help="the number of the delivery, from 1")

    sub = with_database(command(refresh, source=source, output="the warehouse folder"))
    sub.add_argument(
        "--calendar",
        nargs=2,
        type=date.fromisoformat,
        default=rules.REPORTING_CALENDAR,
        metavar="DAY",
    )
    sub.add_argument("--stop-after", choices=STAGES)
    sub.add_argument("--start-over", action="store_true", help="abandon a stopped run")
    sub.add_argument(
        "--file-rows",
        type=int,
        help="cluster the facts by day and merchant, in files of this size",
    )

    sub = with_database(
        command(release, source=source, output="the folder of the editions")
    )
    sub.add_argument(
        "--calendar",
        nargs=2,
        type=date.fromisoformat,
        default=rules.REPORTING_CALENDAR,
        metavar="DAY",
    )

    sub = with_database(command(compact, folder="the warehouse folder"))
    sub.add_argument("fact", choices=FACTS)
    sub.add_argument(
        "--file-rows",
        type=int,
        default=compaction.ROWS_PER_FILE,
        help="the most rows that a file may have",
    )

    sub = with_database(command(bucket, folder="the warehouse folder"))
    sub.add_argument(
        "--buckets",
        type=int,
        help="by default, one for every four million rows of the largest fact",
    )

    with_database(
        command(
            journeys, source=f"for the intents: {source}", folder="the warehouse folder"
        )
    )

    sub = command(
        summarise,
        folder="a folder with the new attempts",
        summaries="the folder of the summaries",
    )
    sub.add_argument(
        "delivery_no", type=int, help="the number by which a replay is recognised"
    )
    sub.add_argument(
        "--transactions", help=f"{source}, if they do not lie beside the attempts"
    )

    sub = command(gateways, summaries="the folder of the summaries")
    sub.add_argument(
        "days", nargs=2, type=date.fromisoformat, help="the first and the last day"
    )

    with_database(
        command(
            verify,
            folder="the warehouse folder",
            output="a folder for the test reports",
        )
    )

    sub = with_database(
        command(
            sql, folder=star, statement="the SQL text", output="a folder for the answer"
        )
    )
    sub.add_argument("--format", choices=["parquet", "csv"], default="parquet")

    sub = with_database(command(metric, folder=star))
    sub.add_argument(
        "name", choices=CATALOGUE, metavar="name", help="a name from `paymart list`"
    )
    sub.add_argument("--by", nargs="+", default=[], metavar="COLUMN")
    sub.add_argument("--where", nargs="+", default=[], metavar="COLUMN=VALUE[,VALUE]")

    with_database(
        command(publish, folder=star, output="a folder for the metric tables")
    )

    sub = command(settle, source=source, output="the folder of the settlement books")
    sub.add_argument(
        "--month",
        type=lambda month: date.fromisoformat(f"{month}-01"),
        metavar="YYYY-MM",
    )
    sub.add_argument("--fee-rate", type=Decimal, default=rules.FEE_RATE)
    sub.add_argument("--tax-rate", type=Decimal, default=rules.TAX_RATE)

    sub = command(merge_refunds, source=source, output="the folder of the refund fact")
    sub.add_argument(
        "delivery_no", type=int, help="the number that the merged rows are marked with"
    )

    sub = command(stream)
    sub.add_argument("job", choices=_STREAMS)
    sub.add_argument("arrivals", help="the folder in which files arrive")
    sub.add_argument("output", help="the folder for the job's result and progress")
    sub.add_argument(
        "--every",
        help="an interval such as '5 minutes'; without it the job catches up and ends",
    )
    sub.add_argument("--transactions", help=f"for attempt-fact: {source}")

    command(
        learn_encoder,
        documents="a folder of Markdown files",
        output="a folder for the encoder",
    )

    for action in (ingest, index):
        sub = with_encoder(
            command(
                action,
                documents="a folder of Markdown files",
                store="the vector store's folder",
            )
        )
        sub.add_argument("--types", nargs="+", default=[], metavar="FILE=TYPE")

    with_hits(
        with_encoder(
            command(
                tune,
                store="the vector store's folder",
                folder="a folder with retrieval_cases",
            )
        )
    )
    with_encoder(command(purge, store="the folder of the vector store"))

    sub = with_hits(
        command(
            add_vectors,
            vectors="Parquet files with an embedding",
            output="the collection's folder",
        )
    )
    sub.add_argument(
        "delivery_no", type=int, help="the number under which the answers are saved"
    )
    sub.add_argument(
        "--key", default="vec_id", help="the column that identifies a vector"
    )
    sub.add_argument("--dimension", type=int, default=DIMENSION)

    sub = with_hits(with_encoder(command(ask, store="the folder of the vector store")))
    sub.add_argument("questions", nargs="+")
    sub.add_argument(
        "--probes",
        type=int,
        help="how many lists of the index a question is compared with",
    )
    sub.add_argument(
        "--exact",
        action="store_true",
        help="scan the whole store instead of using its index",
    )
    return parser


def _format_plans_and_metrics() -> str:
    plans = [
        f"  {name}: {inspect.getdoc(plan)}"
        for name, plan in sorted(all_plans().items())
    ]
    metrics = [f"  {name}: {entry.meaning}" for name, entry in CATALOGUE.items()]
    return "\n".join(
        [
            "Plans, for `paymart run`:",
            *plans,
            "",
            "Metrics, for `paymart metric`:",
            *metrics,
        ]
    )


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    if args.action is None:
        print(_format_plans_and_metrics())
        return 0
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("paymart").setLevel(logging.INFO)
    try:
        spark = SparkSession.getActiveSession() or build_session()
        with own_intermediates(spark):
            if (result := args.action(spark, args)) is not None:
                result.show(args.rows, truncate=100)
    except (JobFailed, StatementError, ValueError, *SPARK_ERRORS) as error:
        print(f"failed: {summarize_error(error)}", file=sys.stderr)
        return 1
    return 0
