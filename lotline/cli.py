"""Run a job or a named query from the command line."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from lotline import schemas
from lotline.jobs import crawl
from lotline.jobs.answer import QuestionAnswerer, Answering, answer_all
from lotline.jobs.cell_index import build_cell_index
from lotline.jobs.chain import Chain, run_pipeline
from lotline.jobs.index import index_store, index_tree
from lotline.jobs.publish import publish_tree
from lotline.jobs.purge import purge
from lotline.jobs.store import compact
from lotline.models.encoders import (
    Encoder,
    onnx_encoder,
    sentence_encoder,
    token_count_encoder,
)
from lotline.models.generators import chat_generator, digest_generator
from lotline.operators.frontier import get_unstored_ids
from lotline.operators.responses import build_detail_requests
from lotline.operators.scoring import Search
from lotline.plans import crawl as crawl_plans
from lotline.plans import indexing, ingest, market, retrieval, topic
from lotline.session import build_session
from lotline.sources.collection import Collection
from lotline.sources.crawl_state import (
    export_json,
    import_json,
    read_crawl_state,
    write_crawl_state,
)
from lotline.sources.document_store import read_documents, unused_paths
from lotline.sources.topics import FolderTopic, KafkaTopic, StartingOffsets, Topic
from lotline.streaming.batches import Schedule
from lotline.streaming.index_updates import start_index_updates
from lotline.streaming.ingest import IngestOptions, start_ingest
from lotline.streaming.reports import read_latest_report

Arguments = argparse.Namespace


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    return {
        name: query
        for module in (crawl_plans, topic, ingest, indexing, retrieval, market)
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }


def _read(spark: SparkSession, path: str, schema: schemas.Schema) -> DataFrame:
    return spark.read.schema(schemas.to_ddl(schema)).parquet(path)


def _starting_offsets(text: str) -> StartingOffsets:
    if text in ("earliest", "latest"):
        return text
    return {int(partition): offset for partition, offset in json.loads(text).items()}


def _build_topic(args: Arguments) -> Topic:
    if args.servers:
        return KafkaTopic(args.servers, args.topic, busiest_share=args.busiest_share)
    return FolderTopic(args.topic)


def _build_schedule(args: Arguments) -> Schedule:
    return Schedule(args.checkpoint, args.interval, args.drain)


def _build_encoder(args: Arguments) -> Encoder:
    if not args.encoder:
        return token_count_encoder(args.vector_size)
    if args.onnx_dir:
        return onnx_encoder(
            args.encoder, args.vector_size, args.onnx_dir, args.text_prefix
        )
    return sentence_encoder(args.encoder, args.vector_size, args.text_prefix)


def _build_answer_config(args: Arguments, filtered: bool) -> Answering:
    generator = chat_generator(*args.chat) if args.chat else digest_generator()
    return Answering(
        generator,
        Search(args.k, filtered),
        encoder=_build_encoder(args),
        cell_index_dir=args.cell_index,
    )


def _read_crawl_responses(
    spark: SparkSession, args: Arguments
) -> tuple[DataFrame, DataFrame]:
    return _read(spark, args.pages, schemas.LISTING_PAGE), _read(
        spark, args.details, schemas.DETAIL_RESPONSE
    )


def _report_skipped(skipped_df: DataFrame, args: Arguments) -> None:
    if args.skipped:
        skipped_df.write.parquet(args.skipped)
    else:
        for path, reason, detail in skipped_df.toLocalIterator():
            print(f"Skipped {path} ({reason}): {detail}")


def _crawl(spark: SparkSession, args: Arguments) -> None:
    """Merge fetched listing pages and ad details into the crawl state."""
    pages_df, details_df = _read_crawl_responses(spark, args)
    if args.saves:
        crawl.collect_ids(args.state, pages_df)
        crawl.store_details(args.state, details_df, args.saves)
    else:
        crawl.refresh(args.state, pages_df, details_df)


def _frontier(spark: SparkSession, args: Arguments) -> None:
    """Add the IDs of fetched listing pages to the crawl state and write the detail URLs still to fetch."""
    state = crawl.collect_ids(
        args.state, _read(spark, args.pages, schemas.LISTING_PAGE)
    )
    build_detail_requests(get_unstored_ids(*state), args.base_url).write.parquet(
        args.out
    )


def _import_crawl(spark: SparkSession, args: Arguments) -> None:
    """Replace the crawl state with a crawler's JSON files."""
    write_crawl_state(import_json(spark, args.ids, args.ads), args.state)


def _export_crawl(spark: SparkSession, args: Arguments) -> None:
    """Write the crawl state as JSON files in two new folders."""
    export_json(read_crawl_state(spark, args.state), args.ids, args.ads)


def _publish(spark: SparkSession, args: Arguments) -> None:
    """Send every readable text file of a folder tree to the topic, and name the others."""
    report = publish_tree(spark, args.root, _build_topic(args))
    if report.queued < report.found:
        _report_skipped(report.skipped, args)


def _ingest(spark: SparkSession, args: Arguments) -> None:
    """Stream the topic into the document store, with a report on every batch."""
    options = IngestOptions(
        starting_offsets=args.starting_offsets,
        max_rate=args.max_rate,
        keep_offsets=args.keep_offsets,
        drop_resends=args.drop_resends,
        quarantine=args.quarantine,
        report=True,
        record_intake=bool(args.max_rate),
        compact_every=args.compact_every,
    )
    start_ingest(
        spark, _build_topic(args), args.store, _build_schedule(args), options
    ).awaitTermination()


def _report(spark: SparkSession, args: Arguments) -> None:
    """Show the ingest's report on its latest batch."""
    for report_df in read_latest_report(spark, args.store):
        report_df.show(truncate=False)


def _compact(spark: SparkSession, args: Arguments) -> None:
    """Merge the store's small files and list the paths that are no longer used."""
    print(*unused_paths(compact(spark, args.store)), sep="\n")


def _index(spark: SparkSession, args: Arguments) -> None:
    """Build a vector collection from a folder tree or from the document store."""
    collection = Collection(args.collections, args.name)
    if args.store:
        index_store(read_documents(spark, args.store), collection, _build_encoder(args))
    elif (
        report := index_tree(spark, args.root, collection, _build_encoder(args))
    ).unreadable:
        _report_skipped(report.skipped, args)
    if args.cell_index:
        build_cell_index(collection.open(spark), args.cell_index)


def _crawl_to_index(spark: SparkSession, args: Arguments) -> None:
    """Carry fetched responses through the crawl state, the topic and the store into a vector collection."""
    collection = Collection(args.collections, args.name)
    config = Chain(
        args.state,
        _build_topic(args),
        args.checkpoint,
        args.store,
        collection,
        args.domain,
    )
    print(
        run_pipeline(config, *_read_crawl_responses(spark, args), _build_encoder(args))
    )


def _purge(spark: SparkSession, args: Arguments) -> None:
    """Take the listings whose files have left a folder tree out of the store and the collection."""
    print(purge(spark, args.root, args.store, Collection(args.collections, args.name)))


def _update_index(spark: SparkSession, args: Arguments) -> None:
    """Keep a vector collection current from the topic."""
    collection = Collection(args.collections, args.name)
    start_index_updates(
        _build_topic(args).stream(spark),
        collection,
        _build_encoder(args),
        _build_schedule(args),
    ).awaitTermination()


def _answer(spark: SparkSession, args: Arguments) -> None:
    """Answer a Parquet table of questions and save the answers."""
    questions_df = _read(spark, args.questions, schemas.QUESTION_BASE)
    answer_all(
        Collection(args.collections, args.name),
        questions_df,
        _build_answer_config(args, args.filtered),
        args.out,
    )


def _ask(spark: SparkSession, args: Arguments) -> None:
    """Answer one question."""
    settings = _build_answer_config(
        args, filtered=bool(args.location or args.max_price)
    )
    answerer = QuestionAnswerer(
        spark, Collection(args.collections, args.name), settings
    )
    print(answerer.ask(args.question, args.location, args.max_price))


def _query(spark: SparkSession, args: Arguments) -> None:
    """Run a named query on a folder of input tables."""
    result_df = get_named_queries()[args.query](spark, args.data_dir)
    if args.out:
        result_df.write.parquet(args.out)
    else:
        result_df.show()


def _add_topic_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--topic",
        required=True,
        help="a Kafka topic's name or, without --servers, a folder",
    )
    parser.add_argument("--servers", help="Kafka bootstrap servers")
    parser.add_argument(
        "--busiest-share",
        type=float,
        default=1.0,
        help="the largest share of a Kafka backlog that one partition holds; 1/N lets N even partitions use --max-rate",
    )


def _add_stream_options(parser: argparse.ArgumentParser) -> None:
    _add_topic_options(parser)
    parser.add_argument(
        "--checkpoint",
        required=True,
        help="the folder that keeps this stream's progress",
    )
    parser.add_argument(
        "--interval", type=float, default=10, help="seconds between batches"
    )
    parser.add_argument(
        "--drain", action="store_true", help="end when the backlog is done"
    )


def _add_collection_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--collections", required=True, help="the folder that holds the collections"
    )
    parser.add_argument("--name", default="listings", help="the collection's name")
    parser.add_argument(
        "--encoder",
        help="a sentence encoder's name; without it, a stand-in counts words",
    )
    parser.add_argument("--onnx-dir", help="the folder with that encoder's ONNX export")
    parser.add_argument("--vector-size", type=int, default=64)
    parser.add_argument(
        "--text-prefix",
        default="",
        help="put before each text, such as 'passage: ' or 'query: '",
    )


def _add_answer_options(parser: argparse.ArgumentParser) -> None:
    _add_collection_options(parser)
    parser.add_argument(
        "--cell-index",
        help="search approximately, through the cell index in this folder",
    )
    parser.add_argument("-k", type=int, default=5, help="chunks per question")
    parser.add_argument(
        "--chat",
        nargs=2,
        metavar=("URL", "MODEL"),
        help="without it, a stand-in hashes the prompt",
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("lotline", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit gives one"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str,
        handler: Callable[[SparkSession, Arguments], None],
        *required_flags: str,
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for flag in required_flags:
            subparser.add_argument(flag, required=True)
        return subparser

    add_command("frontier", _frontier, "--state", "--pages", "--base-url", "--out")
    subparser = add_command("crawl", _crawl, "--state", "--pages", "--details")
    subparser.add_argument(
        "--saves", type=int, help="store the payloads in this many saves instead of one"
    )
    add_command("import-crawl", _import_crawl, "--state", "--ids", "--ads")
    add_command("export-crawl", _export_crawl, "--state", "--ids", "--ads")

    skipped_help = (
        "a new folder for the table of skipped files; without it, they are printed"
    )
    _add_topic_options(subparser := add_command("publish", _publish, "--root"))
    subparser.add_argument("--skipped", help=skipped_help)
    _add_stream_options(subparser := add_command("ingest", _ingest, "--store"))
    subparser.add_argument(
        "--starting-offsets",
        type=_starting_offsets,
        default="earliest",
        help='earliest, latest or {"0": 17, "1": 4}',
    )
    subparser.add_argument(
        "--max-rate", type=int, help="records per second and partition"
    )
    subparser.add_argument(
        "--keep-offsets",
        action="store_true",
        help="store each document's partition and offset",
    )
    subparser.add_argument(
        "--drop-resends", action="store_true", help="store re-sent copies once"
    )
    subparser.add_argument(
        "--quarantine", action="store_true", help="keep invalid messages"
    )
    subparser.add_argument(
        "--compact-every", type=int, help="merge small files after this many batches"
    )
    add_command("report", _report, "--store")
    add_command("compact", _compact, "--store")

    _add_collection_options(subparser := add_command("index", _index))
    source_group = subparser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--root", help="a folder tree of listing files")
    source_group.add_argument("--store", help="a document store")
    subparser.add_argument(
        "--cell-index",
        help="also build a cell index in this folder, for approximate search",
    )
    subparser.add_argument("--skipped", help=skipped_help)
    _add_collection_options(add_command("purge", _purge, "--root", "--store"))
    pipeline_flags = (
        "--state",
        "--pages",
        "--details",
        "--domain",
        "--checkpoint",
        "--store",
    )
    _add_collection_options(
        subparser := add_command("crawl-to-index", _crawl_to_index, *pipeline_flags)
    )
    _add_topic_options(subparser)
    _add_collection_options(subparser := add_command("update-index", _update_index))
    _add_stream_options(subparser)

    _add_answer_options(
        subparser := add_command("answer", _answer, "--questions", "--out")
    )
    subparser.add_argument(
        "--filtered",
        action="store_true",
        help="apply each question's q_location and max_price",
    )
    _add_answer_options(subparser := add_command("ask", _ask))
    subparser.add_argument("question")
    subparser.add_argument("--location", help="exactly as indexed, such as 'quận 9'")
    subparser.add_argument("--max-price", type=float, help="in đồng")

    subparser = add_command("query", _query)
    subparser.add_argument(
        "query",
        choices=sorted(get_named_queries()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    subparser.add_argument("data_dir")
    subparser.add_argument(
        "--out",
        help="a new folder for the whole result; without it, the first rows are shown",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("lotline").setLevel(logging.INFO)
    args.run(SparkSession.getActiveSession() or build_session(args.master), args)
