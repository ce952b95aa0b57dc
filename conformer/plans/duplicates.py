"""Businesses recorded several times, found through the numbers they share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from conformer.operators.groups import linked_groups
from conformer.plans.refresh import attribute_pivot
from conformer.sources.tables import Tables

#: Identifier types whose numbers name one organisation, and the kind of number each holds.
NUMBER_KINDS = {"COREG": "registration", "VATREG": "vat", "DUNS": "duns"}
#: Shorter numbers are placeholders.
SHORTEST_NUMBER = 6
LOWER, UPPER = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def business_numbers(t: Tables) -> DataFrame:
    """(entity_id, kind, number) of live businesses, numbers without spaces and in capitals."""
    businesses = t["entity"].where((F.col("kind") == "B") & (F.col("deleted") == F.lit(False))).select("entity_id")
    kinds = F.create_map(*(F.lit(x) for pair in NUMBER_KINDS.items() for x in pair))
    identifiers = t["entity_identifier"].where((F.col("deleted") == F.lit(False)) & F.col("id_type").isin(list(NUMBER_KINDS)))
    numbers = identifiers.select("entity_id", kinds[F.col("id_type")].alias("kind"), F.col("id_value").alias("number")).unionByName(
        attribute_pivot(t).select("entity_id", F.lit("vat").alias("kind"), F.col("vat_value").alias("number"))
    )
    written = F.translate("number", LOWER + " ", UPPER)
    numbers = numbers.withColumn("number", written).where(F.length("number") >= SHORTEST_NUMBER)
    return numbers.join(businesses, "entity_id", "left_semi")


def duplicate_businesses(t: Tables) -> DataFrame:
    """Live businesses that share a registration, VAT or DUNS number with another, directly or through others.

    One row per business with its group (the smallest entity id in it) and the group's size.
    """
    numbers = business_numbers(t).select("entity_id", F.concat_ws(":", "kind", "number").alias("key"))
    groups = linked_groups(numbers, "entity_id", "key")
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("members"))
    return groups.join(sizes, "group_id").select("entity_id", "group_id", "members")
