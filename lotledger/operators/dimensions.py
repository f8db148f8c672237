"""Dimension tables: deduplicate members, assign surrogate keys and look them up by natural key."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.functions.text import case_insensitive_columns
from lotledger.operators.constraints import TableSpec
from lotledger.operators.joins import join_lookup, prefilter_by_keys
from lotledger.operators.numbering import with_row_numbers


@dataclass(frozen=True, eq=False)
class Dimension(TableSpec):
    """A dimension table, whose primary key is the surrogate key.

    Facts join to members on ``match_on``, which need not be unique. Multiple matches are resolved
    by ``prefer`` (ascending, nulls first), then by lowest id. A ``lenient`` dimension truncates
    and clamps values that don't fit; a strict one rejects them. ``grows`` marks a dimension whose
    cardinality increases with the data rather than staying low.
    """

    match_on: tuple[str, ...] = ()
    prefer: tuple[str, ...] = ()
    lenient: bool = False
    grows: bool = False

    @property
    def attributes(self) -> list[str]:
        """All columns except the surrogate key."""
        return [name for name in self.columns if name != self.primary_key]

    def typed(self, members: DataFrame) -> DataFrame:
        """Cast members to the table's types. Rounding and truncation can create duplicates."""
        cast_columns = self.forced if self.lenient else self.converted
        return members.select(cast_columns(members.columns))

    def shrunken(self) -> "Dimension":
        """Return the dimension with only the columns needed for surrogate key lookup."""
        lookup_cols = (self.primary_key, *self.match_on, *self.prefer)
        return replace(self, columns={name: self.columns[name] for name in lookup_cols})


def get_distinct_members(rows: DataFrame, dimension: Dimension) -> DataFrame:
    """Deduplicate attribute tuples ignoring case, keeping each string's minimum per group."""
    attributes = dimension.attributes
    dtypes = dict(rows.dtypes)
    normalized_cols = case_insensitive_columns(rows, attributes)
    # min() on strings forces a sort-based aggregation; a leading hash makes that sort cheap.
    hashed_df = rows.select(*attributes, F.xxhash64(*normalized_cols).alias("_hash"))
    if not dimension.grows:
        hashed_df = hashed_df.distinct().repartition("_hash")
    min_exprs = (
        F.min(name).alias(name) for name in attributes if dtypes[name] == "string"
    )
    return (
        hashed_df.groupBy("_hash", *normalized_cols)
        .agg(F.count("*"), *min_exprs)
        .select(attributes)
    )


def build_members(rows: DataFrame, dimension: Dimension) -> DataFrame:
    """Return distinct members with surrogate keys from 1, before rounding or truncation."""
    return with_row_numbers(
        get_distinct_members(rows, dimension), dimension.primary_key
    )


def build_new_members(
    rows: DataFrame, stored_df: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return members in ``rows`` but not in ``stored_df``, continuing its gapless id sequence."""
    normalized_cols = zip(
        case_insensitive_columns(rows, dimension.attributes), dimension.attributes
    )
    # Wrapping the attributes in a struct makes the join null-safe.
    join_key = F.struct(*(value.alias(name) for value, name in normalized_cols)).alias(
        "_identity"
    )
    incoming_df = get_distinct_members(rows, dimension).select("*", join_key)
    existing_df = prefilter_members(rows, stored_df, dimension).select(join_key)
    new_df = incoming_df.join(existing_df, "_identity", "left_anti").drop("_identity")
    return with_row_numbers(new_df, dimension.primary_key, first=stored_df.count() + 1)


def prefilter_members(
    batch_df: DataFrame, stored_df: DataFrame, dimension: Dimension
) -> DataFrame:
    """Filter a stored dimension to a superset of the members that the batch can match."""
    return prefilter_by_keys(stored_df, batch_df, dimension.match_on, ignore_case=True)


def attach_key(
    rows: DataFrame,
    members: DataFrame,
    dimension: Dimension,
    origin: DataFrame | None = None,
) -> DataFrame:
    """Add the dimension's surrogate key to each row; null where no member matches.

    Members are deduplicated by natural key before the join, so it never fans out. See
    :func:`join_lookup` for ``origin``.
    """
    join_keys = [f"_match_{index}" for index in range(len(dimension.match_on))]
    sort_key = F.struct(
        *case_insensitive_columns(members, dimension.prefer), dimension.primary_key
    )
    lookup_df = (
        members.groupBy(case_insensitive_columns(members, dimension.match_on))
        .agg(F.min(sort_key)[dimension.primary_key])
        .toDF(*join_keys, dimension.primary_key)
    )
    key_exprs = dict(zip(join_keys, case_insensitive_columns(rows, dimension.match_on)))
    origin = (rows if origin is None else origin).withColumns(key_exprs)
    return join_lookup(
        rows.withColumns(key_exprs), lookup_df, join_keys, origin=origin
    ).drop(*join_keys)
