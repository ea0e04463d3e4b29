"""DataFrame helpers that leave a caller's own columns alone, whatever they are called."""

from collections.abc import Callable
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    explode,
    lit,
    make_valid_utf8,
    md5,
    octet_length,
    regexp_like,
    struct,
    substring,
    unhex,
)

from orderloom.llm.arrays import chunks, to_utf8_bytes, word_spans

_WHITE_SPACE = " \t\n\v\f\r"
_MAX_ID = 2**63 - 1


def text_or_empty(text: Column | str = "text") -> Column:
    """The text as valid UTF-8: null is empty, and broken byte sequences become U+FFFD."""
    return coalesce(make_valid_utf8(text), lit(""))


def has_word(text: Column | str) -> Column:
    """Whether a text has a word. Most texts show that by their first character."""
    begins_with_word = ~substring(text, 1, 1).isin("", *_WHITE_SPACE)
    return begins_with_word | regexp_like(text, lit(f"[^{_WHITE_SPACE}]"))


def total_text_bytes(docs: DataFrame) -> int:
    """The size of all texts, with one byte more for each."""
    return docs.agg(F.sum(coalesce(octet_length("text"), lit(0)) + 1)).first()[0] or 0


def digest(text: Column | str) -> Column:
    """128 bits that stand for a text in shuffles."""
    return unhex(md5(text))


def doc_id_sort_key() -> Column:
    """``doc_id`` as a sort and join key, in which null comes last."""
    return coalesce(col("doc_id").cast("long"), lit(_MAX_ID))


def map_texts(
    function: Callable[[pa.Array], pa.Array], returns: str, text: Column | str
) -> Column:
    """Apply a vectorised ``function`` to a text column, a cache-sized chunk at a time."""

    def by_chunk(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([function(chunk) for chunk in chunks(texts)])

    by_chunk.__name__ = function.__name__
    return arrow_udf(by_chunk, returns)(text)


def word_count(text: Column | str = "text") -> Column:
    """The number of words in a text."""

    def count_words(texts: pa.Array) -> pa.Array:
        starts, _ = word_spans(to_utf8_bytes(texts))
        return pa.array(starts.lengths)

    return map_texts(count_words, "long", text)


def with_struct_fields(rows: DataFrame, record: Column) -> DataFrame:
    """Add the fields of a struct as columns, in place of any columns of their names.

    The struct passes through a generator, or a later filter on a field would compute it again.
    """
    taken = {name.lower() for name in rows.columns}
    spare = next(
        name for number in count() if (name := f"_record_{number}") not in taken
    )
    widened = rows.withColumn(spare, explode(array(record)))
    fields = widened.schema[spare].dataType.names
    return widened.withColumns({name: col(spare)[name] for name in fields}).drop(spare)


def pack_row() -> Column:
    """All columns as the struct ``row``, which joins can carry without a clash of names."""
    return struct("*").alias("row")


def unpack_row(rows: DataFrame, **outputs: Column) -> DataFrame:
    """The columns that :func:`whole_row` packed, with ``outputs`` added or put in their place."""
    names = rows.schema["row"].dataType.names
    added = dict(outputs)
    own = [added.pop(name.lower(), col("row")[name]).alias(name) for name in names]
    return rows.select(*own, *(column.alias(name) for name, column in added.items()))
