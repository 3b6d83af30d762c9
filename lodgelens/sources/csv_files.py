"""Parse CSV exports into typed DataFrames, from files or from file contents stored in a table.

Both readers keep every record and map fields to columns using each file's header. An unquoted LF
or CRLF ends a record, and line endings may be mixed. Empty fields, missing-value tokens and values
that fail to parse become null. Strings are never trimmed, and backslashes are treated literally.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_position,
    array_remove,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    expr,
    flatten,
    from_json,
    get,
    last,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    replace,
    sort_array,
    split,
    struct,
    substr,
    to_json,
    transform,
    when,
    zip_with,
)

from lodgelens.functions.columns import quoted
from lodgelens.functions.parsing import (
    parse_flag,
    parse_iso_date,
    parse_real,
    parse_whole,
)
from lodgelens.operators.cleaning import prevent_filter_pushdown
from lodgelens.operators.joins import lookup_join
from lodgelens.session import materialize
from lodgelens.sources.files import list_files
from lodgelens.sources.schemas import Dataset

RECORD_NUMBER = "record_number"
# String array columns: a file's header, a record's fields, and the requested columns' fields.
HEADER = "_header"
FIELDS = "_fields"
NAMED = "_named"

PARSERS = {
    "boolean": parse_flag,
    "bigint": parse_whole,
    "double": parse_real,
    "date": parse_iso_date,
}

# A quote is escaped by doubling it. Without the second option, Spark drops NUL inside quotes.
_QUOTE_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": '"'}

# A record ends at the first unquoted line break, and only a leading quote starts a quoted field.
# Possessive quantifiers keep matching linear and avoid stack overflows on long input.
_QUOTED_PATTERN = r'"(?:[^"]++|"")*+"'
_RECORD_PATTERN = rf'(?:[^"\r\n]++|(?<![^,\n]){_QUOTED_PATTERN}|"|\r(?!\n|\z))++'
_FIELD_PATTERN = rf",((?:{_QUOTED_PATTERN})?+[^,]*+)"
_ENDS_OUTSIDE_QUOTES_PATTERN = (
    rf'\A(?:[^"]++|(?<![^,\n]){_QUOTED_PATTERN}|(?<=[^,\n])")*+\z'
)

# Files up to this size are read whole, one file per row.
_WHOLE_FILE_BYTES = 2**24
# Prime, so that records with a fixed line count do not put every chunk boundary inside quotes.
_LINES_PER_CHUNK = 1009


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    dataset: Dataset,
    file_column: str | None = None,
    infer_undeclared: bool = False,
) -> DataFrame:
    """Read CSV files or directories, taking the column names from their headers.

    If ``file_column`` is set, the source file path is added under that name. Columns not declared
    in the dataset's schema remain strings unless ``infer_undeclared`` is set. For a dataset
    without multiline fields, all files must have the same header; a mismatch raises an error.
    """
    if not dataset.multi_line:
        raw_df = spark.read.options(**_QUOTE_OPTIONS).csv(
            path, header=True, enforceSchema=False
        )
        names = raw_df.columns
        fields = array(*map(quoted, names)).cast("array<string>")
        records_df = raw_df.select(
            col("_metadata.file_path").alias("_file"), fields.alias(NAMED)
        )
    else:
        blocks_df = _read_blocks(spark, path)
        names = [name for name in collect_header_names(blocks_df) if name]
        records_df = _split_blocks(blocks_df, ["_file"], names)
    column_types = {
        name: dataset.columns.get(name, "string") for name in names or dataset.columns
    }
    if infer_undeclared and column_types.keys() - dataset.columns.keys():
        for name, stats in zip(
            names, infer_types(records_df, names, dataset.missing_tokens)
        ):
            column_types[name] = dataset.columns.get(name, stats["inferred_type"])
    typed_df = cast_fields(records_df, column_types, dataset.missing_tokens, ["_file"])
    return (
        typed_df.withColumnRenamed("_file", file_column)
        if file_column
        else typed_df.drop("_file")
    )


def parse_csv_contents(
    files_df: DataFrame,
    dataset: Dataset,
    keep: Sequence[str] = (),
    spread: bool = False,
) -> DataFrame:
    """Parse CSV files stored one per row in ``content``, using the dataset's schema.

    ``keep`` lists the columns to pass through to each record: any input column, or
    ``RECORD_NUMBER``, the record's 1-based position in its file. If ``spread`` is set, records are
    repartitioned across all cores before their fields are parsed.
    """
    records_df = split_contents(
        with_header(files_df), keep, list(dataset.columns), spread
    )
    return cast_fields(records_df, dataset.columns, dataset.missing_tokens, keep)


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` to a new CSV directory, keeping whitespace and encoding nested types as JSON."""
    json_columns = {
        name: to_json(quoted(name)) for name, data_type in df.dtypes if "<" in data_type
    }
    df.withColumns(json_columns).write.csv(
        path,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def with_header(files_df: DataFrame) -> DataFrame:
    """Strip any leading byte order mark (BOM) from ``content`` and add the ``HEADER`` column."""
    content = col("content")
    without_bom = when(content.startswith("\ufeff"), substr(content, lit(2))).otherwise(
        content
    )
    return files_df.withColumn("content", without_bom).withColumn(
        HEADER, _parse_header(content)
    )


def collect_header_names(files_df: DataFrame) -> list[str]:
    """Collect the distinct column names in ``HEADER``, ordered by their earliest position."""
    names_df = files_df.select(posexplode(HEADER).alias("position", "name"))
    min_positions = (
        names_df.groupBy("name").agg(F.min("position").alias("position")).collect()
    )
    return [
        row.name
        for row in sorted(min_positions, key=lambda row: (row.position, row.name))
    ]


def split_contents(
    files_df: DataFrame,
    keep: Sequence[str] = (),
    names: Sequence[str] = (),
    spread: bool = False,
) -> DataFrame:
    """Split the output of ``with_header`` into one row per CSV record.

    Each row has ``RECORD_NUMBER``, ``FIELDS`` and ``NAMED``, which holds the fields for ``names``.
    A duplicate header name resolves to its first occurrence, and a missing one resolves to null.
    """
    blocks_df = files_df.withColumn("_starts_file", lit(True))
    return _split_blocks(
        blocks_df, [name for name in keep if name != RECORD_NUMBER], names, spread
    )


def nullify_missing(fields: Column | str, missing_tokens: Sequence[str]) -> Column:
    """Replace empty strings and missing-value tokens in an array of fields with null."""
    return transform(
        fields, lambda field: when(~field.isin("", *missing_tokens), field)
    )


def cast_fields(
    records_df: DataFrame,
    column_types: Mapping[str, str],
    missing_tokens: Sequence[str],
    keep: Sequence[str] = (),
    errors_column: str | None = None,
) -> DataFrame:
    """Cast the ``NAMED`` array to typed columns.

    If ``errors_column`` is set, it lists the columns whose values failed to parse in each row.
    Fields of the same type are parsed as one array, because a parser per column would make the
    generated code for a wide table too large for the JVM to compile.
    """
    values = {name: f"get(_texts, {index})" for index, name in enumerate(column_types)}
    typed_arrays = {}
    parse_errors = [array().cast("array<string>")]
    for data_type, parse in PARSERS.items():
        if names := [name for name in column_types if column_types[name] == data_type]:
            raw_values = expr(f"array({', '.join(values[name] for name in names)})")
            typed_arrays[f"_{data_type}"] = transform(raw_values, parse)
            values |= {
                name: f"_{data_type}[{index}]" for index, name in enumerate(names)
            }
            if errors_column:
                parse_errors.append(
                    _find_unparsed_columns(names, raw_values, col(f"_{data_type}"))
                )
    raw_df = records_df.select(
        *keep, nullify_missing(NAMED, missing_tokens).alias("_texts")
    )
    output_columns = [
        expr(f"{value} AS {quoted(name)}") for name, value in values.items()
    ]
    if errors_column:
        output_columns.append(array_sort(concat(*parse_errors)).alias(errors_column))
    return prevent_filter_pushdown(
        raw_df.withColumns(typed_arrays), ["_texts", *typed_arrays]
    ).select(*keep, *output_columns)


def infer_types(
    records_df: DataFrame, names: Sequence[str], missing_tokens: Sequence[str]
) -> list[dict[str, Any]]:
    """Return each ``NAMED`` column's value count, parseable count per type and inferred type."""
    fields_df = records_df.select(posexplode(NAMED).alias("place", "text"))
    parse_exprs = {
        f"n_{data_type}": parse("text") for data_type, parse in PARSERS.items()
    }
    counts_df = (
        fields_df.filter(~col("text").isin("", *missing_tokens))
        .groupBy("place")
        .agg(
            count("*").alias("n_values"),
            *(count(parse_exprs[name]).alias(name) for name in parse_exprs),
        )
    )
    counts_by_index = {row.place: row.asDict() for row in counts_df.collect()}

    def profile_column(index: int, name: str) -> dict[str, Any]:
        stats = counts_by_index.get(index) or dict.fromkeys(counts_df.columns, 0)
        valid_types = (
            dtype for dtype in PARSERS if stats[f"n_{dtype}"] == stats["n_values"] > 0
        )
        return stats | {
            "column_name": name,
            "inferred_type": next(valid_types, "string"),
        }

    return [profile_column(index, name) for index, name in enumerate(names)]


def _find_unparsed_columns(
    names: list[str], raw_values: Column, values: Column
) -> Column:
    parse_failed = zip_with(
        raw_values, values, lambda raw, value: raw.isNotNull() & value.isNull()
    )
    return array_compact(
        zip_with(parse_failed, lit(names), lambda failed, name: when(failed, name))
    )


def _split_fields(record: Column) -> Column:
    def unquote(field: Column) -> Column:
        is_quoted = (
            field.startswith('"') & field.endswith('"') & (octet_length(field) > 1)
        )
        inner = field.substr(lit(2), length(field) - 2)
        return when(is_quoted, replace(inner, lit('""'), lit('"'))).otherwise(field)

    fields = regexp_extract_all(concat(lit(","), record), lit(_FIELD_PATTERN), 1)
    has_no_quotes = ~record.contains('"')
    return when(has_no_quotes, split(record, ",")).otherwise(transform(fields, unquote))


def _parse_header(content: Column) -> Column:
    first_record = array_remove(array(regexp_extract(content, _RECORD_PATTERN, 0)), "")
    return flatten(transform(first_record, _split_fields))


def _split_blocks(
    blocks_df: DataFrame,
    keep: Sequence[str],
    names: Sequence[str],
    spread: bool = False,
) -> DataFrame:
    requested_names = from_json(lit(json.dumps(list(names))), "array<string>")
    indices = transform(
        requested_names, lambda name: array_position(HEADER, name).cast("int") - 1
    )
    exploded_records = posexplode(
        regexp_extract_all("content", lit(_RECORD_PATTERN), 0)
    )
    records_df = (
        blocks_df.withColumn("_places", indices)
        .select(
            *keep,
            "_places",
            "_starts_file",
            exploded_records.alias(RECORD_NUMBER, "_record"),
        )
        .filter(f"{RECORD_NUMBER} > 0 OR NOT _starts_file")
    )
    if spread:
        records_df = records_df.repartition(
            blocks_df.sparkSession.sparkContext.defaultParallelism
        )
    fields_df = records_df.withColumn(FIELDS, _split_fields(col("_record"))).drop(
        "_starts_file", "_record"
    )
    requested_fields = transform("_places", lambda index: get(FIELDS, index))
    return (
        prevent_filter_pushdown(fields_df, [FIELDS])
        .withColumn(NAMED, requested_fields)
        .drop("_places")
    )


def _read_blocks(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read files as record-aligned blocks of ``content``, each with its file's ``HEADER``."""
    file_path = col("_metadata.file_path").alias("_file")
    if list_files(spark, path).filter(col("length") > _WHOLE_FILE_BYTES).isEmpty():
        files_df = spark.read.text(path, wholetext=True).select(
            file_path, col("value").alias("content")
        )
        return with_header(files_df).withColumn("_starts_file", lit(True))

    lines_df = spark.read.text(path, lineSep="\n").select(
        file_path,
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("line"),
        "value",
    )
    chunk_id = expr(f"struct(file_block_start, line div {_LINES_PER_CHUNK}) AS chunk")
    chunks_df = lines_df.groupBy("_file", chunk_id).agg(
        _concat_lines("line", "value").alias("text")
    )
    grouped_chunks = _assign_block_ids(materialize(chunks_df)).groupBy("_file", "piece")
    blocks_df = materialize(
        grouped_chunks.agg(_concat_lines("chunk", "text").alias("content"))
    )
    headers_df = with_header(blocks_df.filter("piece = 0")).select("_file", HEADER)
    joined_df = lookup_join(blocks_df, materialize(headers_df), "_file")
    return joined_df.withColumn("_starts_file", col("piece") == 0)


def _concat_lines(order: str, line: str) -> Column:
    """Build an aggregate that joins ``line`` values with newlines, sorted by ``order``."""
    return array_join(sort_array(collect_list(struct(order, line)))[line], "\n")


def _assign_block_ids(chunks_df: DataFrame) -> DataFrame:
    """Add ``piece``, a per-file block ID that increments after each chunk ending outside quotes.

    Each chunk is scanned twice, assuming it starts outside quotes and then inside them. If both
    scans end in the same quote state, that state is independent of earlier chunks. Otherwise the
    chunk preserves or toggles the previous state. Only these two flags per chunk pass through the
    per-file window.
    """
    quote_flags_df = chunks_df.select(
        "_file",
        "chunk",
        (~col("text").rlike(_ENDS_OUTSIDE_QUOTES_PATTERN)).alias("opens"),
        (~concat(lit('"'), "text").rlike(_ENDS_OUTSIDE_QUOTES_PATTERN)).alias(
            "stays_open"
        ),
    )
    window = Window.partitionBy("_file").orderBy("chunk")
    toggles_df = quote_flags_df.withColumn(
        "flips", count_if(expr("opens AND NOT stays_open")).over(window)
    )
    parity_offset = last(
        expr("if(opens = stays_open, int(opens) + flips, NULL)"), True
    ).over(window)
    quote_state_df = toggles_df.withColumn(
        "closed", (coalesce(parity_offset, lit(0)) + col("flips")) % 2 == 0
    )
    block_id = count_if("closed").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return chunks_df.join(
        quote_state_df.select("_file", "chunk", block_id.alias("piece")),
        ["_file", "chunk"],
    )
