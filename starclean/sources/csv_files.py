"""Read CSV files of any size from storage, splitting each across tasks according to its size.

Spark reads the files as lines. A quoted field may contain line breaks, so parsing a line depends on
whether it starts inside one. Each line is therefore evaluated for both initial quote states, and
window functions propagate the state: first within each block of lines that a task read, then across
a file's blocks. Multiline records are reassembled, and all records are parsed with the ``csv_text``
grammar.

The lines are materialized once. Each block's last line holds its cumulative state and its first may
be a header. Both are flagged so that a scan for them can skip the other lines.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_position,
    bool_or,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    get,
    lag,
    last,
    lead,
    lit,
    lower,
    min_by,
    posexplode,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    when,
)

from starclean.operators.columns import LINE_NO
from starclean.operators.lookup import lookup
from starclean.operators.numbering import with_row_number
from starclean.runtime.scratch import materialize, materialize_large
from starclean.sources.csv_text import (
    ends_inside_quotes,
    find_records,
    map_fields_to_columns,
    null_if_missing,
    split_fields,
)
from starclean.sources.folders import case_insensitive_glob, number_files

CSV = "csv"

# Only an odd number of consecutive quotes can open or close a field.
_UNPAIRED_QUOTE = '(?<!")(?:"")*+"(?!")'


def read_records(
    spark: SparkSession, paths: str | list[str], stored: bool = True
) -> DataFrame:
    """Read all records, including headers, with their ``file``, position ``line_no`` and ``fields``.

    Only a record flagged ``opens_block`` can be a header. A caller that needs just the headers and
    one pass over the records can set ``stored=False`` to avoid materializing the result; the records
    are then parsed on read.
    """
    lines = spark.read.text(
        paths, lineSep="\n", pathGlobFilter=case_insensitive_glob(CSV)
    ).selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS slot",
        "value",
    )
    single_line_df, multiline_df = _merge_multiline_records(_with_quote_state(lines))
    if stored:
        return materialize_large(_parse_records(single_line_df.union(multiline_df)))
    return _parse_records(single_line_df.union(materialize_large(multiline_df)))


def get_file_headers(records: DataFrame) -> DataFrame:
    """Return each ``file`` with its first record as ``header`` and that record's ``header_position``."""
    header_aggs = min_by("fields", LINE_NO).alias("header"), F.min(LINE_NO).alias(
        "header_position"
    )
    return materialize(records.filter("opens_block").groupBy("file").agg(*header_aggs))


def absent_columns(columns: Sequence[str]) -> Column:
    """Return an array of the ``columns`` missing from the lowercased ``header``."""
    return array_except(lit(list(columns)), _header_names())


def extract_fields_by_name(columns: Sequence[str]) -> list[Column]:
    """Extract each column's text from ``fields``, using the index of its name in ``header``."""
    indices = {
        name: array_position(_header_names(), name).cast("int") - 1 for name in columns
    }
    return [
        null_if_missing(get("fields", index)).alias(name)
        for name, index in indices.items()
    ]


def number_records(records: DataFrame) -> DataFrame:
    """Add the file's ``header`` and a per-file ``record_no`` (0 for the header) to each record."""
    numbered_df = with_row_number(records, [LINE_NO], "number").withColumn(
        LINE_NO, col("number")
    )
    with_header_df = lookup(numbered_df, get_file_headers(numbered_df), ["file"])
    record_no = f"{LINE_NO} - header_position AS record_no"
    return with_header_df.selectExpr("file", record_no, "header", "fields")


def read_numbered_records(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder or file, apply ``number_records`` and add a ``file_id`` in file name order."""
    file_ids = number_files(spark, path, CSV, "file_id")
    return lookup(
        number_records(read_records(spark, path)), file_ids, ["file"], "record_no"
    )


def read_csv_folder(
    spark: SparkSession, path: str, columns: Sequence[str]
) -> DataFrame:
    """Read each record's ``file_id``, ``record_no`` and text fields, mapped to ``columns`` by position."""
    return map_fields_to_columns(read_numbered_records(spark, path), columns)


def _header_names() -> Column:
    return transform("header", lambda name: lower(name))


def _partition_by_reader(lines: DataFrame) -> DataFrame:
    """Create one partition per read task. Hash partitioning would put several whole blocks in some."""
    num_partitions = max(lines.rdd.getNumPartitions(), 1)
    return lines.withColumn("reader", spark_partition_id()).repartitionById(
        num_partitions, "reader"
    )


def _block_window() -> WindowSpec:
    return Window.partitionBy("reader", "file", "block").orderBy("slot")


def _file_window() -> WindowSpec:
    return Window.partitionBy("file").orderBy("block")


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _place(slot: Column) -> Column:
    """Return the ``(block, slot)`` position within the file, or null if ``slot`` is null."""
    return when(slot.isNotNull(), struct("block", slot.alias("slot")))


def _accumulate_quote_state(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Accumulate ``from_outside`` and ``from_inside`` (whether a row ends inside quotes, for each
    initial state) over ``window``. Each transition sets, toggles or preserves the quote state.
    """
    is_toggled = (
        count_if(expr("from_outside AND NOT from_inside")).over(window) % 2 == 1
    )
    reset_state = expr("IF(from_outside = from_inside, from_outside != swapped, NULL)")
    return (
        transitions.withColumn("swapped", is_toggled)
        .withColumn("settled", last(reset_state, ignorenulls=True).over(window))
        .withColumn("from_outside", expr("coalesce(settled, false) != swapped"))
        .withColumn("from_inside", expr("coalesce(settled, true) != swapped"))
        .drop("swapped", "settled")
    )


def _with_block_quote_state(lines: DataFrame) -> DataFrame:
    """Add each line's block-local state, both for a block starting outside quotes and inside them.

    This includes the quote state before and after the line, and the previous record's end slot.
    """
    value = col("value")
    has_unpaired_quote = col("matters")
    flagged_df = lines.withColumn(
        "matters", value.contains('"') & value.rlike(_UNPAIRED_QUOTE)
    )
    transitions = {
        "from_outside": has_unpaired_quote & ends_inside_quotes(value),
        "from_inside": ~has_unpaired_quote
        | ends_inside_quotes(concat(lit('"'), value)),
    }
    preceding_window = _preceding_rows(_block_window())
    state_columns = {
        "before_from_outside": lag("from_outside", default=False).over(_block_window()),
        "before_from_inside": lag("from_inside", default=True).over(_block_window()),
        "end_from_outside": expr("max(IF(from_outside, NULL, slot))").over(
            preceding_window
        ),
        "end_from_inside": expr("max(IF(from_inside, NULL, slot))").over(
            preceding_window
        ),
        "quote_slot": expr("max(IF(matters, slot, NULL))").over(_block_window()),
        "opens_block": count_if(btrim(value, lit("\r")) != "").over(preceding_window)
        == 0,
        "closes_block": lead("slot").over(_block_window()).isNull(),
    }
    state_df = _accumulate_quote_state(
        _partition_by_reader(flagged_df).withColumns(transitions), _block_window()
    )
    return state_df.withColumns(state_columns).drop("matters", "reader")


def _with_quote_state(lines: DataFrame) -> DataFrame:
    """Flag whether each line ``starts_inside`` and ``ends_inside`` a quoted field that is closed later.

    The lines of a multiline record share ``previous_end``, the end position of the previous record.
    """
    lines = materialize_large(_with_block_quote_state(lines))
    blocks = lines.filter("closes_block").withColumns(
        {
            "end_from_outside": expr("IF(from_outside, end_from_outside, slot)"),
            "end_from_inside": expr("IF(from_inside, end_from_inside, slot)"),
        }
    )
    block_starts_inside = lag("from_outside", default=False).over(_file_window())
    blocks = _accumulate_quote_state(blocks, _file_window()).withColumn(
        "inside", block_starts_inside
    )
    record_end = _place(expr("IF(inside, end_from_inside, end_from_outside)"))
    block_states = blocks.select(
        "file",
        "block",
        "inside",
        F.max(_place(col("quote_slot")))
        .over(Window.partitionBy("file"))
        .alias("last_quote"),
        F.max(record_end).over(_preceding_rows(_file_window())).alias("earlier_end"),
    )
    starts_inside_sql = "IF(inside, before_from_inside, before_from_outside) AND (block, slot) <= last_quote"
    ends_inside_sql = (
        "IF(inside, from_inside, from_outside) AND (block, slot) < last_quote"
    )
    return lookup(
        lines, materialize(block_states), ["file", "block"], "slot"
    ).withColumns(
        {
            "starts_inside": expr(starts_inside_sql),
            "ends_inside": expr(ends_inside_sql),
            "previous_end": coalesce(record_end, "earlier_end"),
        }
    )


def _merge_multiline_records(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return single-line records and merged multiline records, each at its first line's position."""
    is_fragment = col("starts_inside") | col("ends_inside")
    fragments = lines.filter(is_fragment).withColumn("here", struct("block", "slot"))
    sorted_values = sort_array(collect_list(struct("here", "value")))["value"]
    multiline_df = fragments.groupBy("file", "previous_end").agg(
        F.min("here").alias("start"),
        bool_or("opens_block").alias("opens_block"),
        array_join(sorted_values, "\n").alias("value"),
    )
    single_line_df = lines.filter(~is_fragment).select(
        "file", "block", "slot", "opens_block", "value"
    )
    return single_line_df, multiline_df.select(
        "file", "start.*", "opens_block", "value"
    )


def _parse_records(whole: DataFrame) -> DataFrame:
    records = whole.select(
        "*", posexplode(find_records(col("value"))).alias("part", "record")
    )
    position = struct("file", "block", "slot", "part").alias(LINE_NO)
    fields = split_fields(col("record")).alias("fields")
    return records.select("file", position, fields, "opens_block")
