"""Declarative specs for how the data lake's jobs clean, validate, join and publish tables."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column

from labstrata.functions.text import clean_text, has_words, is_filled, mask_placeholder

# The load date column, present in every raw table.
LOAD_DATE = "dt_carga"


class CleaningRule:
    """Base class for transformations of a single text column. Subclasses implement `apply`."""

    def apply(self, text: Column) -> Column:
        """Return the cleaned text."""
        raise NotImplementedError

    def leaves_text(self, text: Column) -> Column:
        """Return whether the cleaned text is non-empty. Override if this can be checked without cleaning."""
        return is_filled(self.apply(text))


@dataclass(frozen=True)
class CleanText(CleaningRule):
    """Lowercase the text and normalize its whitespace."""

    def apply(self, text: Column) -> Column:
        return clean_text(text)

    def leaves_text(self, text: Column) -> Column:
        return has_words(text)


@dataclass(frozen=True)
class Mask(CleaningRule):
    """Replace a sender's anonymization placeholder with the lake's standard mask."""

    placeholder: str
    mask: str

    def apply(self, text: Column) -> Column:
        return mask_placeholder(text, self.placeholder, self.mask)

    def leaves_text(self, text: Column) -> Column:
        return is_filled(text) if self.mask else super().leaves_text(text)


@dataclass(frozen=True)
class TableSpec:
    """The expected columns and the cleaning and validation rules for a table.

    Attributes:
        name: the table's folder in the raw and curated layers.
        required: columns that must be non-empty after cleaning for a row to be valid.
        cleaning: cleaning rules, keyed by column name.
        columns: the columns that senders are expected to deliver, in order. Raw tables always
            include them; unlisted columns are also preserved.
    """

    name: str
    required: tuple[str, ...]
    cleaning: Mapping[str, CleaningRule] = field(default_factory=dict)
    columns: tuple[str, ...] = ()


@dataclass(frozen=True)
class Extract:
    """An unpartitioned copy of a service table, filtered to rows where `column` equals `value`."""

    name: str
    column: str
    value: object


@dataclass(frozen=True)
class ServiceSpec:
    """A published table built by inner joining a fact table with the entities it references.

    Attributes:
        name: the table's folder in the service layer.
        facts, fact_key: the fact table (the large side) and its join key, which is kept in the result.
        entities, entity_key: the lookup table and its join key; duplicate keys fan out fact rows.
        partition_by: the partition columns of the published table.
        derived: derived entity columns, each mapped to a function that builds its expression.
        dropped: columns from either side to exclude from the output.
        extracts: filtered subsets that are published alongside the table.
    """

    name: str
    facts: TableSpec
    fact_key: str
    entities: TableSpec
    entity_key: str
    partition_by: tuple[str, ...] = ()
    derived: Mapping[str, Callable[[], Column]] = field(default_factory=dict)
    dropped: tuple[str, ...] = ()
    extracts: tuple[Extract, ...] = ()
