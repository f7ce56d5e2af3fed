"""What pricing needs beyond a deal's own report: deals of one customer, and usage that isn't back yet."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.operators.components import connected_components
from meterflow.operators.ordering import number_rows
from meterflow.operators.prepare import UTILITY

KEY = [UTILITY, "account"]
DEAL = [UTILITY, "rfp_name"]


def linked_deals(cleaned_subs: DataFrame) -> DataFrame:
    """Deals that share accounts, directly or through other deals, with the size of their group.

    A customer's load shows up under several names or brokers; the group, named after its
    smallest deal name, is priced once. Every deal of an account is linked to the first of them
    only, so an account listed in very many deals adds no more links than it has deals.
    """
    rows = cleaned_subs.where("rfp_name <> ''")
    listed = rows.where("account is not null").select(*DEAL, "account").distinct()
    shared = (
        listed.groupBy(*KEY).agg(F.min("rfp_name").alias("first"), F.count(F.lit(1)).alias("in_deals"))
        .where("in_deals > 1").drop("in_deals")
    )
    links = listed.join(shared, KEY)
    found = connected_components(
        links.select(F.struct(*DEAL).alias("a"), F.struct(UTILITY, F.col("first").alias("rfp_name")).alias("b")))
    # A root points at nothing, so it joins its own group here.
    groups = (
        found.select("node.*", F.col("root.rfp_name").alias("group_name"))
        .union(found.select("root.*", F.col("root.rfp_name").alias("group_name")).distinct())
    )
    sizes = rows.join(groups, DEAL).groupBy(UTILITY, "group_name").agg(
        F.count_distinct("rfp_name").alias("deals"),
        F.count_distinct("account").alias("accounts"),
        F.count_distinct(F.when(F.col("broker") != "", F.col("broker"))).alias("brokers"),
    )
    own = links.groupBy(*DEAL).agg(F.count(F.lit(1)).alias("shared_accounts"))
    return groups.join(sizes, [UTILITY, "group_name"]).join(own, DEAL).select(
        *DEAL, "group_name", "deals", "accounts", "brokers", "shared_accounts"
    )


def yearly_use(profile: DataFrame) -> DataFrame:
    """Usage of a typical year per account, for accounts whose profile has all twelve months."""
    return profile.groupBy(*KEY).agg(F.sum("use").alias("actual"), F.count("use").alias("months")).where("months = 12").drop("months")


def estimate_missing_accounts(status: DataFrame, known: DataFrame) -> DataFrame:
    """Expected yearly usage of every submitted account, beside the ``actual`` one where it is ``known``.

    The estimate is the median over the other accounts of the utility, or of all utilities
    where it has no other. An account's own readings never count, so estimates
    can be judged on accounts whose usage is back. Accounts are ranked over sorted
    partitions; of each utility only the few values around its middle are looked up.
    """
    # A null scope stands for all utilities together.
    scopes = F.explode(F.array(F.col(UTILITY), F.lit(None).cast("string"))).alias("scope")
    ranked = number_rows(known.select("*", scopes), ["scope"], ["actual", *KEY], "rank")
    sizes = ranked.groupBy(F.col("scope").alias("of")).agg(F.count(F.lit(1)).alias("size"))
    near = ranked.join(F.broadcast(sizes), F.col("scope").eqNullSafe(F.col("of"))).where(F.abs(F.col("rank") - F.col("size") / 2) <= 2)
    middles = near.groupBy("scope", "size").agg(F.map_from_entries(F.collect_list(F.struct("rank", "actual"))).alias("values"))
    own = (
        known.join(ranked.where("scope is not null").select(*KEY, F.col("rank").alias("rank_here")), KEY)
        .join(ranked.where("scope is null").select(*KEY, F.col("rank").alias("rank_overall")), KEY)
    )

    def median_of_others(size: str, values: str, rank: str):
        others = F.col(size) - F.when(F.col(rank).isNull(), 0).otherwise(1)
        places = [F.ceil(others / 2), F.floor(others / 2) + 1]
        # Places from the account's own rank on move up by one.
        low, high = (F.try_element_at(values, (p + F.when(F.col(rank) <= p, 1).otherwise(0)).cast("int")) for p in places)
        return (low + high) / 2

    here = middles.where("scope is not null").select(F.col("scope").alias(UTILITY), F.col("size").alias("size_here"), F.col("values").alias("values_here"))
    overall = middles.where("scope is null").select(F.col("size").alias("size_overall"), F.col("values").alias("values_overall"))
    return (
        status.join(own, KEY, "left")
        .join(F.broadcast(here), UTILITY, "left")
        .join(F.broadcast(overall), F.lit(True), "left")
        .select(
            *KEY, "rfp_name", "status",
            F.coalesce(
                median_of_others("size_here", "values_here", "rank_here"),
                median_of_others("size_overall", "values_overall", "rank_overall"),
            ).alias("estimate"),
            "actual",
        )
    )
