"""Identity resolution: device keys seen on one log row belong to one person.

Each keyed row links its primary key to every key it carries (a star, so k
keys give k links rather than all pairs).  People are the connected
components of these links, labelled by their least key in code-point order.

Components are found with the alternating large-star / small-star
contraction (Kiveris et al., "Connected Components in MapReduce and Beyond",
SoCC 2014): O(log n) rounds of group-by-min and join, instead of one round per
hop of plain label propagation.  Every round is written to the session's
checkpoint folder, which keeps lineage short and survives executor loss; the
loop stops when a round leaves the edge set unchanged, however long the chains.

The least neighbour per key is written out before it is joined back.  Both join
sides then come straight from a shuffle, so adaptive execution splits the
partition of a key that carries a large share of all links.

Placeholder ids (an all-zero imei, a shared mac) are ordinary keys and do
join everyone carrying them; :func:`hub_keys` finds such keys so that callers
can inspect or exclude them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlens.functions.ids import all_user_keys, any_id_present
from bidlens.workspace import discard, materialize, spread


def row_keys(log: DataFrame) -> DataFrame:
    """``keys``: all non-blank device keys of each keyed row, primary key first."""
    return spread(log.where(any_id_present())).select(all_user_keys().alias("keys")).where(F.size("keys") > 0)


def identity_links(log: DataFrame) -> DataFrame:
    """Distinct ``(src, dst)``: each row's primary key linked to each of its keys, itself included."""
    keyed = row_keys(log)
    return keyed.select(F.col("keys")[0].alias("src"), F.explode("keys").alias("dst")).distinct()


def _undirected(links: DataFrame) -> DataFrame:
    """Distinct unordered pairs ``(a, b)`` with ``a > b``; self-links removed."""
    return (
        links.where(F.col("src") != F.col("dst"))
        .select(F.greatest("src", "dst").alias("a"), F.least("src", "dst").alias("b"))
        .distinct()
    )


def large_star(edges: DataFrame, least_near: DataFrame) -> DataFrame:
    """Link every strictly larger neighbour of ``u`` to the least of ``u`` and its neighbours."""
    # Duplicates are harmless here: the small-star step that follows removes them.
    larger = edges.select(F.col("b").alias("u"), F.col("a").alias("v"))
    return larger.join(least_near, "u").select(F.col("v").alias("a"), F.least(F.col("u"), F.col("m")).alias("b"))


def _least_near(edges: DataFrame) -> DataFrame:
    both = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v"))
    )
    return both.groupBy("u").agg(F.min("v").alias("m"))


def _least_below(edges: DataFrame) -> DataFrame:
    return edges.groupBy(F.col("a").alias("u")).agg(F.min("b").alias("m"))


def small_star(edges: DataFrame, least_below: DataFrame) -> DataFrame:
    """Link ``u`` and all its smaller neighbours to the least of them."""
    spokes = edges.join(least_below, edges["a"] == least_below["u"]).select(
        F.col("b").alias("a"), F.col("m").alias("b")
    )
    centre = least_below.select(F.col("u").alias("a"), F.col("m").alias("b"))
    out = spokes.unionByName(centre).where(F.col("a") != F.col("b"))
    return out.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _same_edges(new: DataFrame, new_count: int, old: DataFrame, old_count: int) -> bool:
    """Exact set equality of two distinct edge sets: equal sizes and no edge of one missing from the other."""
    if new_count != old_count:
        return False
    return new.join(old, ["a", "b"], "left_anti").limit(1).count() == 0


def connected_components(spark: SparkSession, vertices: DataFrame, links: DataFrame) -> DataFrame:
    """``(user_key, component)`` for every vertex; ``component`` is the least key of its component.

    ``vertices`` has a ``user_key`` column; ``links`` has ``src`` and ``dst``
    (direction is ignored).  A vertex without links is its own component.
    """
    edges = materialize(spark, _undirected(links), "cc-edges")
    edge_count = edges.count()
    converged = edge_count == 0
    while not converged:
        near = materialize(spark, _least_near(edges), "cc-near")
        half = materialize(spark, large_star(edges, near), "cc-half")
        below = materialize(spark, _least_below(half), "cc-below")
        step = materialize(spark, small_star(half, below), "cc-round")
        step_count = step.count()
        converged = _same_edges(step, step_count, edges, edge_count)
        for finished in (near, half, below, edges):
            discard(spark, finished)
        edges, edge_count = step, step_count
    # At convergence every component is a star around its least key.
    label = edges.groupBy(F.col("a").alias("user_key")).agg(F.min("b").alias("_centre"))
    keys = vertices.select("user_key").distinct()
    return keys.join(label, "user_key", "left").select(
        "user_key", F.coalesce(F.col("_centre"), F.col("user_key")).alias("component")
    )


def device_components(spark: SparkSession, log: DataFrame) -> DataFrame:
    """Connected components over all keys of keyed rows."""
    links = materialize(spark, identity_links(log), "identity-links")
    vertices = links.select(F.col("dst").alias("user_key"))
    return connected_components(spark, vertices, links)


def component_members(components: DataFrame) -> DataFrame:
    """Per component: ``member_count`` and ``members``, its keys sorted ascending, each once."""
    return components.groupBy("component").agg(
        F.count(F.lit(1)).alias("member_count"),
        F.array_sort(F.collect_list("user_key")).alias("members"),
    )


def component_sizes(components: DataFrame) -> DataFrame:
    """Number of components of each size (member count)."""
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return sizes.groupBy("size").agg(F.count(F.lit(1)).alias("components"))


def hub_keys(log: DataFrame, min_degree: int = 50) -> DataFrame:
    """Keys linked to at least ``min_degree`` distinct other keys, with ``degree`` and ``rows``.

    ``rows`` counts keyed log rows that carry the key in any id column,
    repeats included.  Both counts are partial aggregates before their
    shuffles, so a placeholder key on a third of all rows stays cheap.
    """
    pairs = _undirected(identity_links(log))
    degree = (
        pairs.select(F.explode(F.array("a", "b")).alias("user_key"))
        .groupBy("user_key")
        .agg(F.count(F.lit(1)).alias("degree"))
        .where(F.col("degree") >= min_degree)
    )
    carried = (
        row_keys(log).select(F.explode("keys").alias("user_key")).groupBy("user_key").agg(F.count(F.lit(1)).alias("rows"))
    )
    return degree.join(carried, "user_key").select("user_key", "degree", "rows")


def over_merged_members(spark: SparkSession, log: DataFrame, min_degree: int = 50) -> DataFrame:
    """All members of the components that hold a hub key, with the hubs each member is linked to.

    Columns: ``component``, ``user_key``, ``degree`` (distinct other keys linked to it) and
    ``hub_keys`` (linked keys of at least ``min_degree``, ascending; empty when there are none).
    """
    links = materialize(spark, identity_links(log), "identity-links")
    components = materialize(
        spark, connected_components(spark, links.select(F.col("dst").alias("user_key")), links), "components"
    )
    pair = F.array(F.struct(F.col("a").alias("user_key"), F.col("b").alias("other")),
                   F.struct(F.col("b").alias("user_key"), F.col("a").alias("other")))
    near = materialize(spark, _undirected(links).select(F.inline(pair)), "linked-keys")
    # Stored, so that joins know its size and can split a hub that carries a large share of the links.
    degrees = materialize(spark, near.groupBy("user_key").agg(F.count(F.lit(1)).alias("degree")), "key-degrees")
    hubs = degrees.where(F.col("degree") >= min_degree).select(F.col("user_key").alias("other"))
    hubs_near = near.join(hubs, "other").groupBy("user_key").agg(F.array_sort(F.collect_list("other")).alias("hub_keys"))
    merged = components.join(hubs, components["user_key"] == hubs["other"], "left_semi").select("component").distinct()
    members = components.join(merged, "component", "left_semi")
    return members.join(degrees, "user_key", "left").join(hubs_near, "user_key", "left").select(
        "component", "user_key", F.coalesce("degree", F.lit(0)).alias("degree"),
        F.coalesce("hub_keys", F.array().cast("array<string>")).alias("hub_keys"),
    )


def split_over_merged(spark: SparkSession, log: DataFrame, min_degree: int = 50) -> DataFrame:
    """``(component, user_key, person)``: the people left in over-merged components once hub keys link nothing.

    All keys of a row but the hubs still belong together, also where the row's
    primary key is a hub.  Hub keys themselves are left out.
    """
    links = materialize(spark, identity_links(log), "identity-links")
    components = materialize(
        spark, connected_components(spark, links.select(F.col("dst").alias("user_key")), links), "components"
    )
    hubs = materialize(spark, hub_keys(log, min_degree).select("user_key"), "hub-keys")
    merged = components.join(hubs, "user_key", "left_semi").select("component").distinct()
    members = components.join(merged, "component", "left_semi").join(hubs, "user_key", "left_anti")
    members = materialize(spark, members, "over-merged-keys")
    # Rows with the same keys say the same; a digest of the keys stands for the row.
    rows = row_keys(log).distinct().select(F.sha2(F.to_json("keys"), 256).alias("row"), F.explode("keys").alias("user_key"))
    kept = materialize(spark, rows.join(members.select("user_key"), "user_key", "left_semi"), "row-keys")
    least = materialize(spark, kept.groupBy("row").agg(F.min("user_key").alias("least")), "least-keys")
    within = kept.join(least, "row").select(F.col("least").alias("src"), F.col("user_key").alias("dst")).distinct()
    people = connected_components(spark, members, materialize(spark, within, "links-without-hubs"))
    return members.join(people.withColumnRenamed("component", "person"), "user_key").select("component", "user_key", "person")


def changed_components(old: DataFrame, current: DataFrame) -> DataFrame:
    """``(old_component, new_component, members)`` of the old components that carry another label now.

    An old component's label is one of its own keys, so looking up that one key
    tells where all its members went; ``members`` counts the keys it had.
    """
    sizes = old.groupBy(F.col("component").alias("old_component")).agg(F.count(F.lit(1)).alias("members"))
    now = current.select(F.col("user_key").alias("old_component"), F.col("component").alias("new_component"))
    moved = sizes.join(now, "old_component").where(F.col("old_component") != F.col("new_component"))
    return moved.select("old_component", "new_component", "members")


def unified_profiles(occurrences: DataFrame, components: DataFrame) -> DataFrame:
    """Per (component, tag) summed weight; each member key is also a tag of its component with weight 0.

    ``occurrences`` has ``component``, ``tag`` and ``weight``.
    """
    members = components.select("component", F.col("user_key").alias("tag"), F.lit(0).cast("long").alias("weight"))
    return occurrences.select("component", "tag", "weight").unionByName(members).groupBy("component", "tag").agg(
        F.sum("weight").cast("long").alias("weight")
    )
