"""Categorisation: rule lookups and the category cascade.

The rule table is a small dimension. It is reduced to one lookup table keyed by
``<kind>:<key>`` (the primary ``key=value`` map plus eight sub-tag maps) and every lookup is a
broadcast hash join against it, so the feature side is never shuffled for categorisation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placekiln.functions import sql as sq
from placekiln.functions import vocab as V
from placekiln.session import staged
from placekiln.sources.taxonomy import RULE_CLAUSES_SQL

SUBTAG_KINDS = [
    "cuisine", "station", "pitch_sport", "sports_centre_sport", "track_sport",
    "worship_religion_denomination", "worship_denomination", "worship_religion",
]


def pick_primary_rules(rules: DataFrame) -> DataFrame:
    """One category per first clause: the shortest second clause wins, then the smallest category."""
    kept = rules.filter(~((F.col("key_1") == "tourism") & (F.col("value_1") == "information")))
    return kept.groupBy(F.col("key_1").alias("key"), F.col("value_1").alias("value")).agg(
        F.min(F.struct("sub_len", "category"))["category"].alias("category")
    )


# The primary rule per first clause as ``pick_primary_rules`` returns it, in DuckDB SQL over
# ``category_rules``.
PRIMARY_RULES_SQL = f"""
WITH rules AS ({RULE_CLAUSES_SQL}), ranked AS (
    SELECT key_1 AS key, value_1 AS value, category,
           row_number() OVER (PARTITION BY key_1, value_1 ORDER BY sub_len, category) AS rn
    FROM rules
    WHERE NOT (key_1 = 'tourism' AND value_1 = 'information')
)
SELECT key, value, category FROM ranked WHERE rn = 1
"""


def build_subtag_lookups(rules: DataFrame) -> DataFrame:
    """The eight sub-tag lookups as ``(kind, lookup_key, category)``, smallest category per key."""
    k1, v1, k2, v2, k3, v3 = (F.col(c) for c in ["key_1", "value_1", "key_2", "value_2", "key_3", "value_3"])
    worship = (k1 == "amenity") & (v1 == "place_of_worship")
    parts = [
        ("cuisine", (k1 == "amenity") & (v1 == "restaurant") & (k2 == "cuisine"), v2),
        ("station", (k1 == "railway") & (v1 == "station") & (k2 == "station"), v2),
        ("pitch_sport", (k1 == "leisure") & (v1 == "pitch") & (k2 == "sport"), v2),
        ("sports_centre_sport", (k1 == "leisure") & (v1 == "sports_centre") & (k2 == "sport"), v2),
        ("track_sport", (k1 == "leisure") & (v1 == "track") & (k2 == "sport"), v2),
        (
            "worship_religion_denomination",
            worship & (k2 == "religion") & (k3 == "denomination"),
            F.concat(v2, F.lit("="), v3),
        ),
        ("worship_denomination", worship & (k2 == "denomination"), v2),
        ("worship_denomination", worship & (k3 == "denomination"), v3),
        ("worship_religion", worship & (k2 == "religion") & (k3 == ""), v2),
    ]
    union = None
    for kind, cond, key in parts:
        part = rules.filter(cond).select(F.lit(kind).alias("kind"), key.alias("lookup_key"), "category")
        union = part if union is None else union.unionByName(part)
    return union.groupBy("kind", "lookup_key").agg(F.min("category").alias("category"))


def build_lookup(rules: DataFrame) -> DataFrame:
    """All lookups in one table: ``lk`` = ``primary:<key>=<value>`` or ``<kind>:<key>``.

    It is written first: each of the many lookups of a feature repeats the plan behind the table.
    """
    primary = pick_primary_rules(rules).select(
        F.concat(F.lit("primary:"), F.col("key"), F.lit("="), F.col("value")).alias("lk"), "category"
    )
    sub = build_subtag_lookups(rules).select(
        F.concat(F.col("kind"), F.lit(":"), F.col("lookup_key")).alias("lk"), "category"
    )
    return staged(primary.unionByName(sub), "category-lookup")


def company_fallback_sql(company: str) -> str:
    return (
        f"CASE WHEN {sq.isin(company, V.IT_COMPANY_VALUES)} THEN 'information_technology_company' "
        f"WHEN {company} IS NOT NULL THEN 'corporate_or_business_office' END"
    )


# Hash buckets of the lookup; thousands of keys leave a handful in each.
BUCKETS = 4096


class Resolver:
    """Adds lookup results to a feature frame.

    ``request(name, key_sql)`` schedules a lookup; ``apply(df)`` adds one column per request,
    named ``name``. The lookup becomes an array of small maps, one per hash bucket, in a scalar
    subquery that Spark evaluates once. A key then costs the same few steps however many rules
    there are, inside the stage that reads the features.
    """

    def __init__(self, lookup: DataFrame):
        self.lookup = lookup
        self.requests: list[tuple[str, str]] = []

    def request(self, name: str, key_sql: str) -> "Resolver":
        self.requests.append((name, key_sql))
        return self

    def apply(self, df: DataFrame) -> DataFrame:
        rules = self.lookup.where("lk is not null").groupBy("lk").agg(F.min("category").alias("category"))
        filled = rules.groupBy(self.bucket(F.col("lk")).alias("bucket")).agg(F.collect_list(F.struct("lk", "category")).alias("entries"))
        every = df.sparkSession.range(BUCKETS).select(F.col("id").cast("int").alias("bucket")).join(filled, "bucket", "left")
        ordered = F.sort_array(F.collect_list(F.struct("bucket", "entries")))
        none = F.array().cast("array<struct<lk:string,category:string>>")
        maps = every.agg(F.transform(ordered, lambda b: F.map_from_entries(F.coalesce(b["entries"], none))).alias("maps")).scalar()
        found = df.select("*", *[F.expr(key).alias(f"__q_{name}") for name, key in self.requests])
        values = [F.get(maps, self.bucket(F.col(f"__q_{name}")))[F.col(f"__q_{name}")].alias(name) for name, _ in self.requests]
        return found.select(*df.columns, *values)

    @staticmethod
    def bucket(key: Column) -> Column:
        return F.pmod(F.hash(key), F.lit(BUCKETS))


PRIMARY_AFTER_TOURISM = ["leisure", "office", "company"]
PRIMARY_AFTER_COMPANY = [
    "craft", "healthcare", "historic", "natural", "railway", "aeroway", "highway", "man_made",
    "emergency", "landuse",
]
ALTERNATE_MAPPED = [
    "amenity", "shop", "tourism", "leisure", "office", "company", "craft", "healthcare", "historic",
    "natural", "highway", "landuse",
]
ALTERNATE_RAW = [
    "amenity", "shop", "tourism", "leisure", "office", "craft", "healthcare", "historic", "natural",
    "highway", "landuse",
]
ALL_PRIMARY_KEYS = sorted(set(["amenity", "shop", "tourism"] + PRIMARY_AFTER_TOURISM + PRIMARY_AFTER_COMPANY))


def _first_token(x: str) -> str:
    return f"split_part({x}, ';', 1)"


def categorize(df: DataFrame, lookup: DataFrame) -> DataFrame:
    """Add ``main_category`` and ``alternate_categories``.

    ``df`` must carry the effective class columns ``e_<key>`` (see ``effective_columns``)
    and ``is_corroborated``.
    """
    r = Resolver(lookup)
    for k in ALL_PRIMARY_KEYS:
        r.request(f"__p_{k}", f"concat('primary:{k}=', e_{k})")
    cuisine, sport = "e_cuisine", "e_sport"
    religion, denomination = _first_token("e_religion"), _first_token("e_denomination")
    r.request("__s_cuisine", f"CASE WHEN e_amenity = 'restaurant' AND {cuisine} IS NOT NULL THEN concat('cuisine:', {_first_token(cuisine)}) END")
    r.request("__s_station", "CASE WHEN e_railway = 'station' AND e_station IS NOT NULL THEN concat('station:', e_station) END")
    for leisure, kind in [("pitch", "pitch_sport"), ("sports_centre", "sports_centre_sport"), ("track", "track_sport")]:
        r.request(f"__s_{kind}", f"CASE WHEN e_leisure = '{leisure}' AND {sport} IS NOT NULL THEN concat('{kind}:', {_first_token(sport)}) END")
    worship = "e_amenity = 'place_of_worship'"
    r.request("__s_wrd", f"CASE WHEN {worship} AND e_religion IS NOT NULL AND e_denomination IS NOT NULL THEN concat('worship_religion_denomination:', {religion}, '=', {denomination}) END")
    r.request("__s_wd", f"CASE WHEN {worship} AND e_denomination IS NOT NULL THEN concat('worship_denomination:', {denomination}) END")
    r.request("__s_wr", f"CASE WHEN {worship} AND e_religion IS NOT NULL THEN concat('worship_religion:', {religion}) END")
    tokens = f"split({cuisine}, ';', -1)"
    r.request("__a_c1", f"CASE WHEN {cuisine} IS NOT NULL THEN concat('cuisine:', {sq.strip(f'get({tokens}, 0)')}) END")
    r.request("__a_c2", f"CASE WHEN {cuisine} IS NOT NULL AND size({tokens}) >= 2 THEN concat('cuisine:', {sq.strip(f'get({tokens}, 1)')}) END")
    df = r.apply(df)

    name_match = " OR ".join(f"lower(e_name) LIKE {sq.lit(p)}" for p in V.VISITOR_CENTRE_NAME_PATTERNS)
    tourism_cat = (
        "CASE WHEN e_tourism = 'information' THEN CASE "
        f"WHEN {sq.isin('e_information', V.VISITOR_CENTRE_INFORMATION)} THEN 'visitor_center' "
        f"WHEN e_information IS NULL AND ({name_match}) THEN 'visitor_center' "
        "WHEN e_information IS NOT NULL THEN e_information END "
        "ELSE __p_tourism END"
    )
    main = ", ".join(
        [
            "__s_cuisine", "__s_station", "__s_pitch_sport", "__s_sports_centre_sport", "__s_track_sport",
            f"CASE WHEN {worship} THEN coalesce(__s_wrd, __s_wd, __s_wr) END",
            "__p_amenity", "__p_shop", tourism_cat,
            *[f"__p_{k}" for k in PRIMARY_AFTER_TOURISM],
            company_fallback_sql("e_company"),
            *[f"__p_{k}" for k in PRIMARY_AFTER_COMPANY],
            "CASE WHEN is_corroborated THEN 'corporate_or_business_office' END",
            "CASE WHEN e_building = 'office' THEN 'corporate_or_business_office' END",
            "CASE WHEN e_building = 'school' THEN 'school' END",
            "e_amenity", "e_shop",
            "CASE WHEN e_tourism = 'information' THEN e_information ELSE e_tourism END",
            "e_leisure", "e_highway", "e_man_made", "e_emergency", "e_landuse", "e_natural",
            "'point_of_interest'",
        ]
    )
    df = df.withColumn("main_category", F.expr(f"coalesce({main})"))

    def tokens_of(c: str) -> str:
        return (
            f"CASE WHEN {c} IS NOT NULL THEN filter(transform(split({c}, ';', -1), x -> {sq.strip('x')}), x -> x != '') "
            "ELSE CAST(array() AS array<string>) END"
        )

    candidates = (
        "concat(array("
        + ", ".join(
            [
                *[f"__p_{k}" for k in ALTERNATE_MAPPED[:6]],
                company_fallback_sql("e_company"),
                *[f"__p_{k}" for k in ALTERNATE_MAPPED[6:]],
                "CASE WHEN e_building = 'office' THEN 'corporate_or_business_office' END",
                "CASE WHEN e_building = 'school' THEN 'school' END",
                "__a_c1", "__a_c2",
                *[f"e_{k}" for k in ALTERNATE_RAW],
            ]
        )
        + f"), {tokens_of(cuisine)}, {tokens_of(sport)})"
    )
    alternates = f"array_sort(array_distinct(filter({candidates}, x -> x IS NOT NULL AND x != '' AND x != main_category)))"
    helper_cols = [c for c in df.columns if c.startswith("__")]
    return df.withColumn("alternate_categories", F.expr(alternates)).drop(*helper_cols)


EFFECTIVE_PLAIN = [
    "shop", "craft", "healthcare", "historic", "natural", "highway", "man_made", "emergency",
    "landuse", "cuisine", "sport", "station", "religion", "denomination", "information",
    "building", "company",
]


def effective_columns(is_corroborated: str = "is_corroborated") -> list[Column]:
    """The effective class tags used by the cascade, as ``e_<key>`` columns."""
    from placekiln.operators.attributes import PRIMARY_NAME, effective_office_sql, effective_sql

    cols = [F.expr(effective_sql(k)).alias(f"e_{k}") for k in ["amenity", "tourism", "leisure", "railway", "aeroway"]]
    cols += [F.expr(sq.t(k)).alias(f"e_{k}") for k in EFFECTIVE_PLAIN]
    cols += [F.expr(effective_office_sql(is_corroborated)).alias("e_office"), F.expr(PRIMARY_NAME).alias("e_name")]
    return cols


def attach_hierarchy(categories: DataFrame, taxonomy: DataFrame, category_col: str = "category") -> DataFrame:
    """Add ``hierarchy``: the taxonomy path of the category, else ``[category]``."""
    paths = taxonomy.groupBy(F.col("category").alias("__tax_cat")).agg(F.min("hierarchy").alias("__tax_h"))
    joined = categories.join(paths, F.col(category_col) == F.col("__tax_cat"), "left")
    return joined.withColumn(
        "hierarchy", F.coalesce(F.col("__tax_h"), F.array(F.col(category_col)))
    ).drop("__tax_cat", "__tax_h")
