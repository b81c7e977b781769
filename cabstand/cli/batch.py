"""Batch commands that move trips between files, topics, databases, archives and indexes."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from cabstand.cli.arguments import (
    CSV_INPUT,
    INDEX,
    RESULT_OUTPUT,
    SEPARATOR,
    TRIPS_INPUT,
    CommandRegistry,
    write_or_return_result,
    open_index,
    open_topic,
    optional_option,
    read_stored_trips,
    read_trips,
    required_option,
    topic_option,
)
from cabstand.functions.sql_functions import register_sql_functions
from cabstand.plans import deliveries, indexing, loading, table_copy
from cabstand.plans.archive import TripUpsertTable, MonthlyArchive
from cabstand.plans.search import PrefixIndex
from cabstand.schemas import LABELED, UNLABELED
from cabstand.sources.csv_files import read_lines, read_numbered_lines
from cabstand.sources.database import Database
from cabstand.sources.tables import write_table
from cabstand.sources.versions import VersionedTable

command = CommandRegistry()

_LAYOUTS = {"labeled": LABELED, "unlabeled": UNLABELED}
_LAYOUT = optional_option(
    "--layout", "finished or only started trips", "labeled", choices=_LAYOUTS
)


@command(CSV_INPUT, _LAYOUT)
def check_files(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the CSV files whose header or field counts do not match the schema."""
    report = deliveries.header_report(
        read_numbered_lines(spark, args.input), _LAYOUTS[args.layout]
    )
    return report.filter("status != 'ok' OR wrong_width > 0")


@command(*TRIPS_INPUT, _LAYOUT, required_option("--data", "the data folder"))
def import_trips(spark: SparkSession, args: Namespace) -> None:
    """Import trips into a data directory's labeled or unlabeled table for reporting."""
    trips = read_trips(spark, args, _LAYOUTS[args.layout])
    write_table(trips, args.data, f"{args.layout}_trips")


@command(CSV_INPUT, topic_option("--topic", "where the records go"))
def publish_files(spark: SparkSession, args: Namespace) -> None:
    """Publish every CSV record to a topic, unchanged."""
    loading.publish_lines(read_lines(spark, args.input), open_topic(spark, args.topic))


@command(*TRIPS_INPUT, _LAYOUT, topic_option("--topic", "where the trips go"))
def publish_trips(spark: SparkSession, args: Namespace) -> None:
    """Publish stored trips to a topic in the taxi meter message format."""
    schema = _LAYOUTS[args.layout]
    trips = read_trips(spark, args, schema)
    loading.publish_trips(trips, open_topic(spark, args.topic), schema)


@command(CSV_INPUT, required_option("--table", "the relational table to replace"))
def load(spark: SparkSession, args: Namespace) -> str:
    """Load CSV files into a typed database table."""
    lines = read_numbered_lines(spark, args.input)
    return f"loaded {loading.load_lines(lines, Database.of_session(spark), args.table)} rows"


@command(
    CSV_INPUT,
    SEPARATOR,
    required_option("--table", "the folder of the table to replace"),
)
def load_by_header(spark: SparkSession, args: Namespace) -> str:
    """Load CSV files into one typed table using each file's header, and print the table path."""
    table = VersionedTable(spark, args.table)
    loading.load_by_header(
        read_numbered_lines(spark, args.input), table, args.separator
    )
    return table.current().path


@command(
    required_option("--table", "the relational table"),
    required_option("--range-column", "a number or time column that divides its rows"),
    optional_option(
        "--ranges", "how many ranges are read at once", Database.connections, type=int
    ),
    required_option("--output", "the folder of the copy"),
)
def copy_table(spark: SparkSession, args: Namespace) -> str:
    """Copy a database table to Parquet, verify the copy, and print its path."""
    database = Database.of_session(spark)
    table_copy.copy_table(
        database, args.table, args.range_column, args.ranges, args.output
    )
    return VersionedTable(spark, args.output).current().path


@command(
    required_option("--sql", "the query"),
    optional_option(
        "--split-by", "a number or time column of the result that divides its rows"
    ),
    RESULT_OUTPUT,
)
def query(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Push a query down to the database and read its result in parallel."""
    return write_or_return_result(
        Database.of_session(spark).read_query(args.sql, args.split_by), args.output
    )


@command(
    *TRIPS_INPUT,
    _LAYOUT,
    required_option("--sql", "a query over the view trips"),
    RESULT_OUTPUT,
)
def sql(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Run Spark SQL over trips, with the distance and calendar name functions registered."""
    register_sql_functions(spark)
    trips = read_trips(spark, args, _LAYOUTS[args.layout])
    trips.createOrReplaceTempView("trips")
    return write_or_return_result(spark.sql(args.sql), args.output)


@command(
    CSV_INPUT,
    required_option("--output", "the folder of the export"),
    optional_option("--records", "how many records", loading.SUBSET_RECORDS, type=int),
)
def export(spark: SparkSession, args: Namespace) -> str:
    """Export the first N CSV records without a header, and print the output path."""
    lines = read_numbered_lines(spark, args.input)
    return loading.export_first_records(lines, args.output, args.records)


@command(CSV_INPUT, INDEX)
def rebuild_index(spark: SparkSession, args: Namespace) -> str:
    """Rebuild a search index with flat documents from CSV files."""
    lines = read_numbered_lines(spark, args.input)
    return f"rebuilt in {indexing.rebuild_index(lines, open_index(spark, args.index)):.1f} seconds"


@command(
    *TRIPS_INPUT,
    required_option("--output", "the folder for documents and refused trips"),
)
def render_json(spark: SparkSession, args: Namespace) -> str:
    """Write trips as JSON Lines matching the index mapping, and print the output path."""
    return indexing.write_json_documents(read_trips(spark, args), args.output)


@command(*TRIPS_INPUT, required_option("--index", "the folder of the prefix index"))
def index_prefixes(spark: SparkSession, args: Namespace) -> None:
    """Build the search-as-you-type index."""
    PrefixIndex(spark, args.index).build(read_trips(spark, args))


@command(
    required_option("--index", "the folder of the prefix index"),
    required_option("--text", "the searches", nargs="+"),
)
def search(spark: SparkSession, args: Namespace) -> DataFrame:
    """Count the indexed trips that match each search query."""
    return PrefixIndex(spark, args.index).search(args.text)


@command(
    *TRIPS_INPUT,
    required_option("--archive", "the folder of the archive"),
    optional_option("--month", "reload only this month, as yyyy-MM"),
)
def archive(spark: SparkSession, args: Namespace) -> DataFrame:
    """Archive trips partitioned by pickup month, and show the updated manifest."""
    trips = read_trips(spark, args)
    monthly_archive = MonthlyArchive(spark, args.archive)
    if args.month:
        monthly_archive.reload_month(trips, args.month)
    else:
        monthly_archive.load(trips)
    return monthly_archive.manifest().orderBy("pickup_month")


@command(
    CSV_INPUT,
    required_option("--table", "the folder of the merged table"),
    optional_option("--start-from", "Parquet trips from which to start the table anew"),
)
def merge(spark: SparkSession, args: Namespace) -> DataFrame:
    """Upsert CSV records into a trip table by id, and count rows by merge outcome."""
    table = TripUpsertTable(spark, args.table)
    initial_trips = (
        read_stored_trips(spark, args.start_from) if args.start_from else None
    )
    table.merge(read_numbered_lines(spark, args.input), into=initial_trips)
    return table.read().groupBy("outcome").count()
