"""Records of the same person under different customer ids.

Two records match when their birth dates are equal and their normalised
names are within one edit (insert, delete or substitute a letter); matches
are then closed transitively into groups.  Normalisation lower-cases,
folds accented Latin letters, drops combining marks and everything that is
not a letter, and sorts the name's words, so ``"Anla  Ravintawal"`` and
``"ravintawal anla"`` agree.

Candidates come from one-deletion variants (the name itself and every
string with one letter removed, keyed by birth date): two names within one
edit always share a variant.  Records are first collapsed to distinct
(name, birth date) nodes, so a variant group holds at most the few distinct
names one edit away from it, never all the records of a crowded key.
Addresses are reported as supporting evidence.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inscribe.functions.json import parse_json_fields
from inscribe.functions.parse import parse_date
from inscribe.operators.graph import linked_components
from inscribe.sources.stored import written

# Accented Latin letters folded to their base letter.
FOLDS = [
    ("a", "àáâãäåāăą"), ("e", "èéêëēĕėęě"), ("i", "ìíîïĩīĭį"), ("o", "òóôõöøōŏő"), ("u", "ùúûüũūŭůűų"),
    ("y", "ýÿŷ"), ("c", "çćĉċč"), ("n", "ñńņň"), ("s", "śŝşš"), ("z", "źżž"), ("d", "ďđ"), ("g", "ğĝģ"),
    ("h", "ĥħ"), ("j", "ĵ"), ("k", "ķ"), ("l", "ĺļľł"), ("r", "ŕŗř"), ("t", "ţťŧ"), ("w", "ŵ"),
]
ACCENTED = "".join(chars for _, chars in FOLDS)
BASE = "".join(base * len(chars) for base, chars in FOLDS)


def normalise_name(c: Column) -> Column:
    """Lower-case, fold accents, keep letters and single spaces, sort the words."""
    s = F.translate(F.lower(c), ACCENTED, BASE)
    s = F.regexp_replace(s, r"[^a-z ]", "")
    words = F.array_sort(F.filter(F.split(F.trim(s), " +"), lambda w: w != ""))
    return F.nullif(F.array_join(words, " "), F.lit(""))


def _records(feeds: Mapping[str, DataFrame]) -> DataFrame:
    cust = feeds["raw_customers"].select(
        F.trim("customer_id").alias("customer_id"), "name", "dob", "door_no", "street", "city")
    f = parse_json_fields(feeds["raw_insurance_dataset"], ["customer_id", "name", "dob", "door_no", "street", "city"],
                          keep=[], valid_col=None)
    ds = f.select(F.trim("customer_id").alias("customer_id"), "name", "dob", "door_no", "street", "city")
    recs = cust.unionByName(ds).select(
        "customer_id", normalise_name(F.col("name")).alias("name_key"), parse_date("dob", trim=True).alias("dob"),
        F.lower(F.regexp_replace(F.concat_ws(" ", "door_no", "street", "city"), r"\s+", " ")).alias("address"))
    return recs.filter(F.col("customer_id").isNotNull() & F.col("name_key").isNotNull() & F.col("dob").isNotNull())


def fuzzy_customer_matches(feeds: Mapping[str, DataFrame], max_edits: int = 1) -> DataFrame:
    """``(customer_id, match_group, group_size, shared_address)`` for ids matched to at least one other id.

    ``match_group`` is the smallest id of the group; ``shared_address`` is
    true when the id shares a normalised address with another id of its group.
    """
    recs = written(_records(feeds), "matching_records")  # read several times below, parsed once
    # A name with its birth date stands for all records that have both; its smallest id represents it.
    nodes = recs.groupBy("dob", "name_key").agg(F.min("customer_id").alias("rep"))
    n = F.length("name_key")
    variants = nodes.select(
        "rep", "dob", "name_key",
        F.explode(F.array_union(
            F.array(F.col("name_key")),
            F.transform(F.sequence(F.lit(1), n), lambda i: F.concat(F.substring("name_key", 1, i - 1),
                                                                      F.substring("name_key", i + 1, n))))).alias("variant"))
    # The written names are small on disk, their variants are not: they are never sent whole to every task.
    a, b = variants.alias("a"), variants.hint("merge").alias("b")
    pairs = (
        a.join(b, (F.col("a.dob") == F.col("b.dob")) & (F.col("a.variant") == F.col("b.variant"))
               & (F.when(F.col("a.name_key") < F.col("b.name_key"),  # most rows meet only themselves: not compared
                         F.levenshtein(F.col("a.name_key"), F.col("b.name_key"))) <= max_edits))
        .select(F.col("a.rep").alias("a"), F.col("b.rep").alias("b"))
    )
    members = recs.join(nodes, ["dob", "name_key"]).select(F.col("customer_id").alias("a"), F.col("rep").alias("b"))
    comp = linked_components(members.unionByName(pairs)).withColumnRenamed("node", "customer_id")
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    addr = recs.select("customer_id", "address").distinct().join(comp, "customer_id")
    shared = addr.groupBy("component", "address").agg(F.countDistinct("customer_id").alias("_ids")).filter(
        F.col("_ids") > 1)
    with_addr = addr.join(shared.select("component", "address"), ["component", "address"], "left_semi") \
        .select("customer_id").distinct().withColumn("shared_address", F.lit(True))
    return (
        comp.join(sizes, "component").filter(F.col("group_size") >= 2)
        .join(with_addr, "customer_id", "left")
        .select("customer_id", F.col("component").alias("match_group"), "group_size",
                F.coalesce("shared_address", F.lit(False)).alias("shared_address"))
    )
