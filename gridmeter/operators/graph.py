"""Connected components, and the sites that moving devices link.

Components are found by alternating star contractions: each round points every node at
the least node it can see, first for its larger neighbours and then for its smaller ones.
The number of rounds grows with the logarithm of the longest chain.  Every round is
checkpointed, so the plan stays short and lost executors cost one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmeter.session import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component``: the least node reachable from each node that has a link to another one.

    ``links`` has two columns of one orderable type.  Rows with a null or with equal ends are
    ignored, and so are repeated links and their direction.
    """
    checkpoint_root(links.sparkSession)
    links = links.toDF("node", "other").where(F.col("node") != F.col("other"))
    links = links.select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other"))
    links = links.distinct().checkpoint()
    before = None
    while True:
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "other"))).first()
        if now[0] == 0 or now == before:
            break
        before = now
        both = links.union(links.select("other", "node"))
        least = both.groupBy("node").agg(F.min("other").alias("least")).withColumn("least", F.least("node", "least"))
        larger = (
            both.join(least, "node")
            .where(F.col("other") > F.col("node"))
            .select(F.col("other").alias("node"), F.col("least").alias("other"))
            .distinct()
        )
        least = larger.groupBy("node").agg(F.min("other").alias("least"))
        smaller = larger.join(least, "node").where(F.col("other") != F.col("least")).select("other", "least")
        links = smaller.union(least).toDF("node", "other").distinct().checkpoint()
    roots = links.select(F.col("other").alias("node"), "other").distinct()
    return links.union(roots).toDF("node", "component")


def device_site_links(curated: DataFrame, devices: DataFrame) -> DataFrame:
    """Distinct (device_id, site_id) pairs: curated sites, plus registry sites of reporting devices."""
    reported = curated.select("device_id", "site_id").where(F.col("site_id").isNotNull()).distinct()
    registry = devices.select("device_id", "site_id").where(F.col("site_id").isNotNull()).distinct()
    reg_of_reporting = registry.join(reported.select("device_id").distinct(), "device_id", "left_semi")
    return reported.unionByName(reg_of_reporting).distinct()


def connected_sites(links: DataFrame) -> DataFrame:
    """``site_id, component_id``: the least site id reachable from each site.

    Each device links its sites as a star around its least one, never as all pairs.
    """
    checkpoint_root(links.sparkSession)
    links = links.select("device_id", "site_id").checkpoint()
    centres = links.groupBy("device_id").agg(F.min("site_id").alias("centre"))
    components = connected_components(links.join(centres, "device_id").select("site_id", "centre"))
    return (
        links.select("site_id")
        .distinct()
        .join(components.withColumnRenamed("node", "site_id"), "site_id", "left")
        .select("site_id", F.coalesce("component", "site_id").alias("component_id"))
    )


def site_relocation_components(curated: DataFrame, devices: DataFrame) -> DataFrame:
    """Sites in components of two or more sites, with the component's least site and size."""
    comp = connected_sites(device_site_links(curated, devices))
    sizes = comp.groupBy("component_id").agg(F.count(F.lit(1)).alias("sites"))
    return comp.join(sizes, "component_id").where(F.col("sites") >= 2).select("site_id", "component_id", "sites")
