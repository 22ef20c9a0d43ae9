"""An exact Jaccard similarity join of sets that are stored as one row per member.

The join uses prefix filtering. Each set is sorted by ascending item frequency. A qualifying pair
shares so many items that the first few shared ones fall in the prefix of both sets (Xiao et al.,
"Efficient similarity joins for near-duplicate detection", 2011). Items are hashed into classes, and
when there are more shared items than classes, two must fall in the same class. Sets are therefore
joined on *pairs* of prefix items from one class (Wang et al., "Local similarity search for
unstructured text", 2016), so a single frequent item does not generate candidate pairs.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from riskmart.operators.joins import skew_join
from riskmart.operators.ordered import Aggregate, with_preceding_aggregates
from riskmart.runtime import materialize

# The number of classes grows with the required overlap, which keeps the signature count linear.
_SHARED_ITEMS_PER_CLASS = 4

_PAIR_COLUMNS = ["small", "large", "small_size", "large_size"]


def _min_overlap_sql(size: str, other_size: str, threshold: Fraction) -> str:
    """Build SQL for the minimum overlap that sets of the given sizes need to meet ``threshold``."""
    numerator, denominator = threshold.as_integer_ratio()
    return f"((({size} + {other_size}) * {numerator} + {numerator + denominator - 1}) DIV {numerator + denominator})"


def rank_items(members: DataFrame, min_size: int) -> DataFrame:
    """Return the items that occur in multiple sets, with their set's ``size`` and their ``reach``.

    ``reach`` is the item's one-based rank within its set, by descending frequency.
    """
    members = materialize(members)
    set_sizes = (
        members.groupBy("set_id")
        .agg(expr("count(*) AS size"))
        .filter(f"size >= {min_size}")
    )
    item_frequencies = (
        members.groupBy("item").agg(expr("count(*) AS holders")).filter("holders > 1")
    )
    shared_items = skew_join(
        skew_join(members, item_frequencies, "item", spread="set_id"),
        set_sizes,
        "set_id",
        spread="item",
    )
    frequency_order = [desc("holders"), desc("item")]
    ranked_items = with_preceding_aggregates(
        shared_items, ["set_id"], frequency_order, after=Aggregate("sum", "1")
    )
    return materialize(
        ranked_items.selectExpr("set_id", "item", "size", "after + 1 AS reach")
    )


def _build_signatures(
    ranked_items: DataFrame, threshold: Fraction, min_size: int
) -> DataFrame:
    """Build each set's signatures for every size ``band`` that may hold a match no larger than it.

    A band is identified by its lower size bound, ``min_size`` times a power of two.
    """
    numerator, denominator = threshold.as_integer_ratio()

    def build_band_index_sql(size: str) -> str:
        return f"length(bin(greatest({size} DIV {min_size}, 1))) - 1"

    min_match_size = f"((size * {numerator} + {denominator - 1}) DIV {denominator})"
    # When an overlap of one can qualify, a shared pair is not guaranteed, so join on single items.
    num_classes = f"ceil(({_min_overlap_sql('band', 'band', threshold)} - 1) / {_SHARED_ITEMS_PER_CLASS})"
    min_overlap = _min_overlap_sql(
        "size", f"greatest(band, {min_match_size})", threshold
    )
    return (
        ranked_items.withColumn(
            "step",
            expr(
                f"explode(sequence({build_band_index_sql(min_match_size)}, {build_band_index_sql('size')}))"
            ),
        )
        .selectExpr(
            "*", f"shiftleft({min_size}L, step) AS band", f"{num_classes} AS classes"
        )
        .filter(f"reach + classes >= {min_overlap}")
        .groupBy(
            "set_id",
            "size",
            "band",
            "classes",
            expr("IF(classes = 0, reach, pmod(xxhash64(item), classes)) AS class"),
        )
        .agg(expr("sort_array(collect_list(struct(reach, item))) AS items"))
        .selectExpr("*", "posexplode(items) AS (at, rarer)")
        .selectExpr(
            "*", "explode(IF(classes = 0, items, slice(items, 1, at))) AS commoner"
        )
        .selectExpr(
            "xxhash64(band, rarer.item, commoner.item) AS signature",
            "set_id",
            "size",
            "size < 2 * band AS own_band",
            "rarer.reach + greatest(classes - 1, 0) AS most_shared",
        )
    )


def find_candidate_pairs(
    ranked_items: DataFrame, threshold: Fraction, min_size: int
) -> DataFrame:
    """Return the distinct pairs of a ``small`` and a ``large`` set that share a signature."""
    signatures = materialize(_build_signatures(ranked_items, threshold, min_size))

    def alias_join_side(prefix: str, rows: DataFrame) -> DataFrame:
        return rows.selectExpr(
            "signature",
            f"set_id AS {prefix}",
            f"size AS {prefix}_size",
            f"most_shared AS {prefix}_most",
        )

    small_signatures = alias_join_side("small", signatures.filter("own_band"))
    return (
        skew_join(
            alias_join_side("large", signatures),
            small_signatures,
            "signature",
            spread="large",
        )
        .filter(
            "small_size < large_size OR (small_size = large_size AND small < large)"
        )
        .filter(
            f"least(small_most, large_most) >= {_min_overlap_sql(*_PAIR_COLUMNS[2:], threshold)}"
        )
        .select(*_PAIR_COLUMNS)
        .distinct()
    )


def find_similar_sets(
    members: DataFrame, threshold: Fraction, min_size: int = 1
) -> DataFrame:
    """Return all pairs ``set_a < set_b`` with a Jaccard ``similarity`` of at least ``threshold``.

    ``members`` must hold distinct ``(set_id, item)`` rows. Full sets are never collected into arrays.
    """
    ranked_items = rank_items(members, min_size)
    candidates = materialize(find_candidate_pairs(ranked_items, threshold, min_size))
    small_set_items = skew_join(
        ranked_items.selectExpr("set_id AS small", "item"),
        candidates,
        "small",
        spread="item",
    )
    large_set_items = ranked_items.selectExpr("set_id AS large", "item")
    return (
        skew_join(small_set_items, large_set_items, ["large", "item"], spread="small")
        .groupBy(*_PAIR_COLUMNS)
        .agg(expr("count(*) AS shared"))
        .filter(f"shared >= {_min_overlap_sql(*_PAIR_COLUMNS[2:], threshold)}")
        .selectExpr(
            "least(small, large) AS set_a",
            "greatest(small, large) AS set_b",
            "shared",
            "shared / (small_size + large_size - shared) AS similarity",
        )
    )
