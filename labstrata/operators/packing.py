"""Carrying many short texts through a shuffle as one.

A shuffled row gives each text an offset, a length and padding. For lab rows these outweigh the texts,
and they break up the repeats on which compression depends.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    nullif,
    replace,
    substring_index,
    when,
)
from pyspark.sql.types import StringType, StructType

from labstrata.operators.shapes import quoted

_PACKED_COLUMN = "_packed_texts"

# Within a text, both characters are written as pairs that begin with the escape. Alone, it stands for null.
_SEPARATOR, _ESCAPE = "\x1f", "\x1b"
_ESCAPE_SEQUENCES = ((_ESCAPE, f"{_ESCAPE}e"), (_SEPARATOR, f"{_ESCAPE}s"))


@dataclass(frozen=True)
class Packing:
    """Joins the `texts` of rows of a `schema` into one column, and restores them byte for byte."""

    schema: StructType
    texts: Sequence[str]

    @classmethod
    def of(cls, rows: DataFrame, apart: Sequence[str]) -> "Packing":
        """For all text columns but those that must stay `apart`. A single one would gain nothing."""
        kept = {name.lower() for name in apart}
        texts = [field.name for field in rows.schema if field.dataType == StringType()]
        texts = [name for name in texts if name.lower() not in kept]
        return cls(rows.schema, texts if len(texts) > 1 else [])

    def pack(self, rows: DataFrame) -> DataFrame:
        """The rows with one column in place of the texts."""
        if not self.texts:
            return rows
        parts = (_escape(col(quoted(name))) for name in self.texts)
        others = (quoted(name) for name in rows.columns if name not in self.texts)
        return rows.select(*others, concat_ws(_SEPARATOR, *parts).alias(_PACKED_COLUMN))

    def unpack(self, rows: DataFrame) -> DataFrame:
        """The original columns in their order, and then any that the rows have gained."""
        if not self.texts:
            return rows
        columns = {
            name: col(quoted(name))
            for name in (*self.schema.names, *rows.columns)
            if name != _PACKED_COLUMN
        }
        for name, part in zip(
            self.texts, _split_packed(col(_PACKED_COLUMN), len(self.texts))
        ):
            columns[name] = _unescape(part).alias(
                name, metadata=self.schema[name].metadata
            )
        return rows.select(*columns.values())


def _split_packed(packed: Column, count: int) -> list[Column]:
    """Halving scans each byte only a few times and, unlike `split`, leaves broken UTF-8 as it is."""
    if count == 1:
        return [packed]
    half = count // 2
    front, back = (
        substring_index(packed, _SEPARATOR, parts) for parts in (half, half - count)
    )
    return [*_split_packed(front, half), *_split_packed(back, count - half)]


def _escape(text: Column) -> Column:
    escaped = text
    for character, pair in _ESCAPE_SEQUENCES:
        escaped = replace(escaped, lit(character), lit(pair))
    is_plain = ~text.contains(_ESCAPE) & ~text.contains(_SEPARATOR)
    return when(is_plain, text).otherwise(coalesce(escaped, lit(_ESCAPE)))


def _unescape(part: Column) -> Column:
    text = nullif(part, lit(_ESCAPE))
    for character, pair in reversed(_ESCAPE_SEQUENCES):
        text = replace(text, lit(pair), lit(character))
    return when(part.contains(_ESCAPE), text).otherwise(part)
