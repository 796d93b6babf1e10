"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetmill.operators.relational import alias_columns


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and a non-null ``text``, so that other columns cannot cause name collisions."""
    return docs.select(
        *alias_columns(doc_id=F.col("doc_id").cast("long"), text=text_or_empty())
    )


def content_hash(text: Column | str) -> Column:
    """Return the 32-byte SHA-256 digest of a text."""
    return F.unhex(F.sha2(text, 256))


def named_struct(**fields: Column) -> Column:
    """Build a struct column from the given fields."""
    return F.struct(*alias_columns(**fields))


def nest_row(df: DataFrame, **temp_columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions with the added temporary columns."""
    return df.select(F.struct("*").alias("row"), *alias_columns(**temp_columns))


def unnest_row(df: DataFrame, **result_columns: Column) -> DataFrame:
    """Undo :func:`nest_row` and add the result columns, replacing any existing columns of the same name."""
    names = df.schema["row"].dataType.names
    input_columns = {
        name.lower() if name.lower() in result_columns else name: F.col("row")[name]
        for name in names
    }
    return df.select(*alias_columns(**(input_columns | result_columns)))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for reuse in ``body``. Spark does not eliminate common subexpressions inside lambdas."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def prefix_sums(numbers: Column) -> Column:
    """Compute the inclusive prefix sums of an array in O(n log n) by doubling the stride at each level."""

    def add_stride(sums: Column, level: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), level)
        return F.transform(
            sums, lambda total, i: total + F.coalesce(F.get(sums, i - stride), F.lit(0))
        )

    def scan(values: Column) -> Column:
        levels = F.sequence(F.lit(0), F.log2(F.size(values) + 1).cast("int"))
        return F.aggregate(levels, values, add_stride)

    return let(numbers, scan)


def match_spans(text: Column, pattern: str) -> Column:
    """Return the ``start`` and ``end`` offsets of the leftmost non-overlapping regex matches.

    Offsets are zero-based, in code points and end-exclusive. The pattern must never produce an empty match.
    """

    def compute_spans(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        ends = prefix_sums(
            F.zip_with(
                gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
            )
        )
        return F.zip_with(
            ends,
            matches,
            lambda end, match: named_struct(start=end - F.length(match), end=end),
        )

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), compute_spans)
