"""Skew-tolerant joins that stay parallel when one key holds a large share of the rows."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, zeroifnull

from labstrata.operators.packing import Packing
from labstrata.operators.screening import KeyFilter
from labstrata.operators.shapes import quoted, union_by_name
from labstrata.operators.skew import HotKeys

# Maximum uncompressed size of a broadcast, as a multiple of the threshold applied to its file size.
MAX_EXPANSION_FACTOR = 16
BYTES_PER_FIELD = 16


@dataclass(frozen=True)
class EntityLookup:
    """The lookup side of joins on string or integer keys, where either side may be skewed.

    Entities that are measured to be small enough are broadcast, which avoids shuffling the facts.
    Otherwise each side's hot keys are salted, and only the matching rows on the other side are
    replicated for each salt. Entity statistics are computed once and reused across joins.

    Detecting hot keys reads each side an extra time, so pass scans rather than shuffle outputs.

    Attributes:
        selective: filter out unmatched facts before any shuffle. Use when many facts have no entity.
        packed: pack the facts' string columns into one for the shuffle. This helps if all of them
            are needed downstream, but the join condition cannot reference them.
    """

    rows: DataFrame
    on: Sequence[str]
    selective: bool = False
    packed: bool = False

    def join(
        self, facts: DataFrame, how: str = "inner", condition: Column | None = None
    ) -> DataFrame:
        """Inner or left join the facts to the entities.

        A left join salts only the facts' hot keys, since replicating facts would add unmatched rows.
        """
        if how not in ("inner", "left"):
            raise ValueError(f"Copied entities would repeat in a {how} join")
        if self._are_few:
            return _join(facts, broadcast(self.rows), self.on, how, condition)
        # Keys of different types can be equal and yet hash differently.
        if (
            not self.selective
            or facts.select(*self.on).dtypes != self.rows.select(*self.on).dtypes
        ):
            return self._join_shuffled(facts, how, condition)
        candidates, unmatched = self._key_filter.split(facts)
        joined = self._join_shuffled(candidates, how, condition)
        return joined if how == "inner" else union_by_name([joined, unmatched])

    def _join_shuffled(
        self, facts: DataFrame, how: str, condition: Column | None
    ) -> DataFrame:
        fact_hot_keys = HotKeys.of(facts, self.on)
        packing = Packing.of(facts, apart=self.on if self.packed else facts.columns)
        facts = packing.pack(facts)
        entities = self.rows
        salt_cols = []
        if fact_hot_keys.salts:
            salt_cols.append("_fact_salt")
            facts = fact_hot_keys.spread(facts, salt_cols[-1])
            entities = fact_hot_keys.copy(entities, salt_cols[-1])
        if how == "inner" and self._hot_keys.salts:
            salt_cols.append("_entity_salt")
            facts = self._hot_keys.copy(facts, salt_cols[-1])
            entities = self._hot_keys.spread(entities, salt_cols[-1])
        return packing.unpack(
            _join(
                facts, entities.hint("merge"), [*self.on, *salt_cols], how, condition
            ).drop(*salt_cols)
        )

    @cached_property
    def _are_few(self) -> bool:
        return fits_broadcast(self.rows)

    @cached_property
    def _hot_keys(self) -> HotKeys:
        return HotKeys.of(self.rows, self.on)

    @cached_property
    def _key_filter(self) -> KeyFilter:
        return KeyFilter.of(self.rows, self.on)


def join_skewed(
    facts: DataFrame,
    entities: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
) -> DataFrame:
    """Run a single skew-tolerant join using `EntityLookup`."""
    return EntityLookup(entities, on).join(facts, how, condition)


def join_group_aggregates(
    df: DataFrame,
    aggregates: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
) -> DataFrame:
    """Join rows to their per-group aggregates, treating null keys as equal.

    A null-safe join reshuffles both sides instead of reusing the aggregate's partitioning. This
    lets adaptive query execution split a skewed group or broadcast a small aggregate table.
    """
    return _join(df, aggregates, on, how, condition, null_safe=True)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether `df` is within the session's broadcast threshold and also small when uncompressed.

    The optimizer only knows compressed file sizes, and a few megabytes of repeated rows can expand
    to gigabytes. So a DataFrame that looks small, and is therefore cheap to scan, is also measured.
    """
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    if int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()) > threshold:
        return False
    lengths = (
        zeroifnull(octet_length(col(quoted(name)).cast("string")))
        for name in df.columns
    )
    uncompressed_bytes = df.agg(
        F.sum(sum(length + BYTES_PER_FIELD for length in lengths))
    ).first()[0]
    return (uncompressed_bytes or 0) <= MAX_EXPANSION_FACTOR * threshold


def _join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str,
    condition: Column | None,
    null_safe: bool = False,
) -> DataFrame:
    key_aliases = {name: f"_right_{name}" for name in on}
    predicates = [
        col(name).eqNullSafe(col(alias)) if null_safe else col(name) == col(alias)
        for name, alias in key_aliases.items()
    ]
    if condition is not None:
        predicates.append(condition)
    return left.join(
        right.withColumnsRenamed(key_aliases), reduce(and_, predicates), how
    ).drop(*key_aliases.values())
