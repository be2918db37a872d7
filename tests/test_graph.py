"""Site components from label propagation equal a union-find over the same links."""

from hypothesis import given, settings
from hypothesis import strategies as st

from gridmeter.operators.graph import connected_sites

# Device and site names are made up for the test.
links_strategy = st.lists(
    st.tuples(st.sampled_from([f"dev-{i}" for i in range(8)]), st.sampled_from([f"site-{i:02d}" for i in range(12)])),
    min_size=1,
    max_size=30,
)


def _union_find(links):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_device = {}
    for d, s in links:
        find(s)
        if d in by_device:
            a, b = find(by_device[d]), find(s)
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            by_device[d] = s
    groups = {}
    for s in parent:
        groups.setdefault(find(s), []).append(s)
    return {s: min(members) for members in groups.values() for s in members}


@settings(max_examples=6, deadline=None)
@given(links_strategy)
def test_components_match_union_find(spark, links):
    df = spark.createDataFrame(sorted(set(links)), "device_id string, site_id string")
    got = {r["site_id"]: r["component_id"] for r in connected_sites(df).collect()}
    assert got == _union_find(links)


def test_a_long_chain_converges(spark):
    chain = [(f"dev-{i}", f"site-{i:02d}") for i in range(10)] + [(f"dev-{i}", f"site-{i + 1:02d}") for i in range(10)]
    got = {r["site_id"]: r["component_id"] for r in connected_sites(spark.createDataFrame(chain, "device_id string, site_id string")).collect()}
    assert set(got.values()) == {"site-00"} and len(got) == 11
