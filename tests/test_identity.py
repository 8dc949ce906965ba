"""Connected components against a union-find over the same links, plus hand-made graphs."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from bidlens.functions.times import request_time
from bidlens.operators.identity import component_members, component_sizes, connected_components, identity_links
from bidlens.plans import identity
from bidlens.plans.profiling import profile_history_unpack
from bidlens.sources.tables import bid_log


def union_find(vertices, edges):
    parent = {v: v for v in vertices}

    def find(v):
        while parent[v] != v:
            parent[v] = parent[parent[v]]
            v = parent[v]
        return v

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for v in vertices:
        groups.setdefault(find(v), []).append(v)
    return {v: min(members) for members in groups.values() for v in members}


def _components(spark, vertices, edges):
    vdf = spark.createDataFrame([(v,) for v in vertices], "user_key string")
    edf = spark.createDataFrame(edges or [], "src string, dst string")
    return {r.user_key: r.component for r in connected_components(spark, vdf, edf).collect()}


def test_small_graph_with_isolated_vertex(spark):
    vertices = [f"v{i:02d}" for i in range(12)]
    edges = [("v01", "v02"), ("v02", "v03"), ("v05", "v04"), ("v06", "v07"), ("v07", "v05"),
             ("v09", "v10"), ("v10", "v11"), ("v11", "v09"), ("v00", "v00"), ("v03", "v01")]
    assert _components(spark, vertices, edges) == union_find(vertices, edges)


def test_long_chain_converges(spark):
    vertices = [f"k{i:04d}" for i in range(300)]
    order = vertices[:]
    random.Random(7).shuffle(order)
    edges = list(zip(order, order[1:]))
    got = _components(spark, vertices, edges)
    assert set(got.values()) == {"k0000"}


def test_hub_joins_everyone(spark):
    vertices = ["hub"] + [f"d{i:03d}" for i in range(200)]
    edges = [(v, "hub") for v in vertices[1:]]
    got = _components(spark, vertices, edges)
    assert set(got.values()) == {"d000"}


def test_random_graphs_match_union_find(spark):
    rng = random.Random(11)
    vertices = [f"n{i:03d}" for i in range(150)]
    edges = [(rng.choice(vertices), rng.choice(vertices)) for _ in range(120)]
    assert _components(spark, vertices, edges) == union_find(vertices, edges)


def test_log_components_match_union_find(spark, sf001):
    links = identity.identity_edges(spark, sf001).collect()
    vertices = sorted({r.dst for r in links})
    expected = union_find(vertices, [(r.src, r.dst) for r in links])
    got = {r.user_key: r.component for r in identity.device_id_components(spark, sf001).collect()}
    assert got == expected


def test_members_and_size_law(spark, odd):
    comps = identity.device_id_components(spark, odd)
    members = component_members(comps).collect()
    for r in members:
        assert list(r.members) == sorted(set(r.members)) and r.member_count == len(r.members)
        assert r.component == r.members[0]
    sizes = component_sizes(comps).collect()
    assert sum(r.size * r.components for r in sizes) == comps.count()


def test_unified_profiles_keep_total_weight(spark, odd):
    from bidlens.plans.profiling import daily_user_profiles_geo

    merged = identity.unified_profiles_store(spark, odd)
    per_user = daily_user_profiles_geo(spark, odd)
    total = merged.agg(F.sum("weight")).first()[0]
    assert total == per_user.agg(F.sum("weight")).first()[0]
    comps = identity.device_id_components(spark, odd)
    missing = comps.join(
        merged, (comps["component"] == merged["component"]) & (comps["user_key"] == merged["tag"]), "left_anti"
    )
    assert missing.count() == 0


def test_preview_is_first_twenty_components(spark, sf0001):
    preview = identity.unified_profiles_preview(spark, sf0001).collect()
    comps = sorted({r.component for r in identity.device_id_components(spark, sf0001).collect()})
    assert [r.component for r in sorted(preview)] == comps[:20]
    merged = identity.unified_profiles_store(spark, sf0001).collect()
    for r in preview:
        rows = sorted((m.tag, m.weight) for m in merged if m.component == r.component)
        assert r.tags == ",".join(f"{t},{w}" for t, w in rows)


def _linked(links):
    """Distinct other keys linked to each key, in either direction."""
    near = {}
    for r in links:
        near.setdefault(r.dst, set())
        if r.src != r.dst:
            near.setdefault(r.src, set()).add(r.dst)
            near[r.dst].add(r.src)
    return near


def test_over_merged_people_list_every_member_and_its_hubs(spark, sf001):
    links = identity.identity_edges(spark, sf001).collect()
    near = _linked(links)
    people = union_find(sorted(near), [(r.src, r.dst) for r in links])
    for min_degree in (50, 8):
        hubs = {k for k, others in near.items() if len(others) >= min_degree}
        merged = {people[k] for k in hubs}
        expected = {(people[k], k, len(near[k]), tuple(sorted(near[k] & hubs))) for k in near if people[k] in merged}
        rows = identity.unified_profiles_members(spark, sf001, min_degree).collect()
        assert {(r.component, r.user_key, r.degree, tuple(r.hub_keys)) for r in rows} == expected
        assert len(rows) == len(expected) and (min_degree > 8 or expected)


def test_changed_person_ids_match_both_sets_of_people(spark, sf001):
    day = "2026-03-07"
    log = bid_log(spark, sf001)
    before = identity_links(log.where(request_time(F.col("requestdate")) < F.lit(f"{day} 00:00:00").cast("timestamp"))).collect()
    whole = identity_links(log).collect()
    old = union_find(sorted({r.dst for r in before}), [(r.src, r.dst) for r in before])
    now = union_find(sorted({r.dst for r in whole}), [(r.src, r.dst) for r in whole])
    moved = {}
    for key, person in old.items():
        if now[key] != person:
            moved.setdefault((person, now[key]), []).append(key)
    rows = identity.person_id_changes(spark, sf001, day).collect()
    assert sorted(map(tuple, rows)) == sorted((a, b, len(keys)) for (a, b), keys in moved.items())
    assert rows and all(r.new_component < r.old_component for r in rows)
    assert not {r.new_component for r in rows} & {r.old_component for r in rows}


def test_person_history_sums_the_devices_of_each_person(spark, sf001):
    people = {r.user_key: r.component for r in identity.device_id_components(spark, sf001).collect()}
    expected = {}
    for r in profile_history_unpack(spark, sf001).collect():
        entry = expected.setdefault((people.get(r.row_key, r.row_key), r.day, r.tag), [0, 0])
        entry[0] += r.weight
        entry[1] += 1
    rows = identity.person_profile_history(spark, sf001).collect()
    assert {(r.person, r.day, r.tag): [r.weight, r.devices] for r in rows} == expected
    assert len(rows) == len(expected)


def test_split_of_over_merged_people(spark, sf001, odd):
    from bidlens.functions.ids import all_user_keys

    for data in (sf001, odd):
        log = bid_log(spark, data)
        rows = [r.keys for r in log.select(all_user_keys().alias("keys")).collect() if r.keys]
        components = union_find({k for keys in rows for k in keys}, [(keys[0], k) for keys in rows for k in keys])
        near = {}
        for keys in rows:
            for k in keys[1:]:
                if k != keys[0]:
                    near.setdefault(keys[0], set()).add(k)
                    near.setdefault(k, set()).add(keys[0])
        hubs = {k for k, others in near.items() if len(others) >= 50}
        merged = {components[h] for h in hubs}
        rest = [[k for k in keys if k not in hubs] for keys in rows]
        people = union_find({k for keys in rest for k in keys}, [(keys[0], k) for keys in rest for k in keys])
        found = {tuple(r) for r in identity.overmerged_person_split(spark, data).collect()}
        assert found == {(components[k], k, p) for k, p in people.items() if components[k] in merged}


def test_merging_profiles_moves_tags_once(spark):
    from bidlens.operators.identity import unified_profiles

    occurrences = spark.createDataFrame([("a", "t", 2), ("a", "t", 1), ("c", "u", 1)], "component string, tag string, weight long")
    people = spark.createDataFrame([("a", "a"), ("b", "a"), ("c", "c")], "user_key string, component string")
    merged = unified_profiles(occurrences, people)
    assert sorted(map(tuple, merged.collect())) == [("a", "a", 0), ("a", "b", 0), ("a", "t", 3), ("c", "c", 0), ("c", "u", 1)]
    assert merged._jdf.queryExecution().sparkPlan().toString().count("Join") == 0


def test_preview_reads_stored_profiles(spark, sf0001):
    files = identity.unified_profiles_preview(spark, sf0001).inputFiles()
    assert files and all("merged-preview" in name for name in files)


def test_preview_merges_only_the_people_shown(spark, sf0001):
    merged = spark.read.parquet(*identity.unified_profiles_preview(spark, sf0001).inputFiles())
    assert merged.select("component").distinct().count() == 20
