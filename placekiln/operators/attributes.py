"""Per-feature projections: identity, names, brand, addresses, contacts, socials and more.

Each projection is SQL text over the tag map ``properties`` (see ``placekiln.functions.sql``)
wrapped as a ``Column``; whole projections stay inside one whole-stage-codegen span.
"""

from __future__ import annotations

from pyspark.sql import Column

from placekiln.functions import vocab as V
from placekiln.functions.sql import (
    PROPS, any_, col, first, has, isin, key_prefix, lit, set_flag, strip, t,
)

RULE_TYPE = (
    "array<struct<variant:string,language:string,perspectives:struct<mode:string,countries:array<string>>,"
    "value:string,between:array<double>,side:string>>"
)
ADDRESS_TYPE = "array<struct<freeform:string,locality:string,postcode:string,region:string,country:string>>"

# ---------------------------------------------------------------- identity

PLACE_ID = f"concat('osm:', {t('@type')}, '/', {t('@id')})"
OSM_VERSION = f"try_cast({t('@version')} AS INT)"
OSM_EPOCH = f"try_cast({t('@timestamp')} AS BIGINT)"


def epoch_to_iso_sql(seconds: str) -> str:
    """Epoch seconds as ``YYYY-MM-DDTHH:MM:SSZ`` in UTC, whatever the session time zone."""
    day = f"floor(({seconds}) / 86400)"
    sod = f"(({seconds}) - {day} * 86400)"
    return (
        f"CASE WHEN ({seconds}) IS NOT NULL THEN format_string('%sT%02d:%02d:%02dZ', "
        f"date_format(date_add(DATE'1970-01-01', CAST({day} AS INT)), 'yyyy-MM-dd'), "
        f"CAST({sod} DIV 3600 AS INT), CAST(({sod} % 3600) DIV 60 AS INT), CAST({sod} % 60 AS INT)) END"
    )


def epoch_year_sql(seconds: str) -> str:
    return f"year(date_add(DATE'1970-01-01', CAST(floor(({seconds}) / 86400) AS INT)))"


UPDATE_TIME = epoch_to_iso_sql(OSM_EPOCH)


def place_id() -> Column:
    """``osm:<type>/<id>`` from the exporter attributes."""
    return col(PLACE_ID)


def osm_version() -> Column:
    return col(OSM_VERSION)


def osm_epoch() -> Column:
    return col(OSM_EPOCH)


def update_time() -> Column:
    return col(UPDATE_TIME)


def version_or_one() -> Column:
    return col(f"coalesce({OSM_VERSION}, 1)")


def sources_sql(record_id: str, updated: str) -> str:
    return (
        "array(named_struct('property', '', 'dataset', 'OpenStreetMap', 'license', 'ODbL-1.0', "
        f"'record_id', {record_id}, 'update_time', {updated}, 'confidence', CAST(1.0 AS DOUBLE)))"
    )


def sources(record_id: str = PLACE_ID, updated: str = UPDATE_TIME) -> Column:
    """The single OpenStreetMap source record of a place."""
    return col(sources_sql(record_id, updated))


# ---------------------------------------------------------------- names

PRIMARY_NAME = f"coalesce({t('name')}, {t('brand')})"


def primary_name() -> Column:
    """The name tag, else the brand; never the operator."""
    return col(PRIMARY_NAME)


LOCALIZED_NAMES = (
    f"transform_keys(map_filter({PROPS}, (k, v) -> v != '' AND ("
    f"(startswith(k, 'name:') AND instr(substr(k, 6), ':') = 0 AND NOT {isin('substr(k, 6)', V.NON_LANGUAGE_NAME_SUFFIXES)}) "
    "OR k IN ('alt_name', 'int_name')) "
    f"AND NOT (k IN ('name:alt_name', 'name:int_name') AND coalesce({PROPS}[substr(k, 6)] != '', false))), "
    "(k, v) -> CASE WHEN startswith(k, 'name:') THEN substr(k, 6) ELSE k END)"
)


def localized_names() -> Column:
    """Language-to-name map of ``name:<lang>`` tags plus ``alt_name`` and ``int_name``.

    When ``name:alt_name`` or ``name:int_name`` meets its plain tag, the plain tag wins.
    """
    return col(LOCALIZED_NAMES)


def _name_rules_sql() -> str:
    stems = [s for s, _ in V.NAME_RULE_VARIANTS]
    lang_stems = [s for s in stems if s != "int_name"]
    variant = "CASE " + " ".join(
        f"WHEN substring_index(e.key, ':', 1) = {lit(s)} THEN {lit(v)}" for s, v in V.NAME_RULE_VARIANTS
    ) + " ELSE 'alternate' END"
    qualifies = (
        f"e.value != '' AND ({isin('e.key', stems)} OR "
        f"({isin('substring_index(e.key, :sep:, 1)', lang_stems)} AND size(split(e.key, ':')) = 2))"
    ).replace(":sep:", "':'")
    rules = (
        f"transform(filter(map_entries({PROPS}), e -> {qualifies}), e -> named_struct("
        f"'variant', {variant}, "
        "'language', CASE WHEN instr(e.key, ':') > 0 THEN split_part(e.key, ':', 2) END, "
        "'perspectives', CAST(NULL AS struct<mode:string,countries:array<string>>), "
        "'value', e.value, 'between', CAST(NULL AS array<double>), 'side', CAST(NULL AS string)))"
    )
    return f"CASE WHEN size({rules}) > 0 THEN {rules} ELSE CAST(NULL AS {RULE_TYPE}) END"


NAME_RULES = _name_rules_sql()


def name_rules() -> Column:
    """Typed alternative, official, short, local, regional, international and nick names."""
    return col(NAME_RULES)


BRAND = (
    f"named_struct('wikidata', {t('brand:wikidata')}, 'names', named_struct("
    f"'primary', {t('brand')}, "
    f"'common', transform_keys(map_filter({PROPS}, (k, v) -> startswith(k, 'brand:') AND instr(substr(k, 7), ':') = 0 "
    "AND substr(k, 7) NOT IN ('wikidata', 'wikipedia') AND v != ''), (k, v) -> substr(k, 7)), "
    f"'rules', CAST(NULL AS {RULE_TYPE})))"
)


def brand() -> Column:
    """Brand struct: wikidata, primary brand name and one-level ``brand:<lang>`` names."""
    return col(BRAND)


# ---------------------------------------------------------------- addresses and contacts


def addresses_sql(country: str) -> str:
    fields = {
        "freeform": f"{t('addr:street')} || coalesce(' ' || {t('addr:housenumber')}, '')",
        "locality": t("addr:city"),
        "postcode": t("addr:postcode"),
        "region": "CAST(NULL AS string)",
        "country": f"CAST({country} AS string)",
    }
    entry = ", ".join(f"'{name}', {value}" for name, value in fields.items())
    return f"filter(array(named_struct({entry})), a -> coalesce(a.freeform, a.postcode, a.locality) IS NOT NULL)"


def addresses(country: str) -> Column:
    """One address entry when street, postcode or city is set, else an empty list."""
    return col(addresses_sql(country))


WEBSITE = first(["website", "contact:website"])
PHONE = first(["phone", "contact:phone"])
EMAIL = first(["email", "contact:email"])
HAS_CONTACT = f"({WEBSITE} IS NOT NULL OR {PHONE} IS NOT NULL)"


def as_list_sql(value: str) -> str:
    return f"CASE WHEN {value} IS NOT NULL THEN array({value}) ELSE CAST(array() AS array<string>) END"


def websites() -> Column:
    return col(as_list_sql(WEBSITE))


def emails() -> Column:
    return col(as_list_sql(EMAIL))


def phones() -> Column:
    return col(as_list_sql(PHONE))


LINKEDIN = "https://www.linkedin.com/"


def _social_sql(keys: list[str], profiles: str) -> str:
    """The profile URL behind a tag that holds a URL, a URL without its scheme, or a handle."""
    value = f"nullif({strip(first(keys))}, '')"
    hosts = "|".join(["^www[.]", *(d.replace(".", "[.]") for d in V.SOCIAL_DOMAINS)])
    handle = f"{lit(profiles)} || regexp_replace({value}, '^@?/*', '')"
    if profiles.startswith(LINKEDIN):
        handle = f"if({value} RLIKE '(?i)^(in|company)/', '{LINKEDIN}' || {value}, {handle})"
    schemeless = f"if({value} RLIKE '(?i){hosts}', 'https://' || {value}, {handle})"
    return f"if({value} RLIKE '(?i)^https?://', {value}, {schemeless})"


SOCIALS = (
    "filter(array_distinct(array_compact(array("
    + ", ".join(_social_sql(keys, prefix) for keys, prefix in V.SOCIAL_PLATFORMS)
    + "))), s -> s != '')"
)


def socials() -> Column:
    """Profile URLs for six platforms, distinct, in platform order."""
    return col(SOCIALS)


PAYMENT_METHODS = (
    f"array_sort(transform(filter(map_entries({PROPS}), e -> startswith(e.key, 'payment:') "
    "AND instr(substr(e.key, 9), ':') = 0 AND e.value IN ('yes', 'only')), e -> substr(e.key, 9)))"
)


def payment_methods() -> Column:
    """Sorted one-level ``payment:<method>`` suffixes valued ``yes`` or ``only``."""
    return col(PAYMENT_METHODS)


LEVEL = first(["level", "layer"])


def level() -> Column:
    return col(LEVEL)


RAW_TAGS = (
    f"CASE WHEN size(map_filter({PROPS}, (k, v) -> NOT startswith(k, '@'))) > 0 "
    f"THEN map_filter({PROPS}, (k, v) -> NOT startswith(k, '@')) END"
)


def raw_tags() -> Column:
    """All tags except the exporter's ``@`` attributes; NULL when none remain."""
    return col(RAW_TAGS)


# ---------------------------------------------------------------- effective tags and lifecycle


def effective_sql(key: str) -> str:
    """A class tag, falling back to its ``disused:`` then ``construction:`` form."""
    return first([key] + [p + key for p in V.LIFECYCLE_PREFIXES])


def effective(key: str) -> Column:
    return col(effective_sql(key))


def effective_office_sql(is_corroborated: str) -> str:
    company = t("company")
    none_of = " AND ".join(f"{t(k)} IS NULL" for k in V.OFFICE_INFERENCE_BLOCKERS)
    return (
        f"coalesce({t('office')}, CASE WHEN {isin(company, V.IT_COMPANY_VALUES)} THEN 'it' "
        f"WHEN {company} IS NOT NULL THEN 'company' "
        f"WHEN ({is_corroborated}) AND {none_of} THEN 'company' END)"
    )


def effective_office(is_corroborated: str) -> Column:
    return col(effective_office_sql(is_corroborated))


def _lifecycle_sql() -> str:
    recon = any_(*[has("construction:" + k) for k in ["amenity", "tourism", "leisure", "railway"]], set_flag(t("construction")))
    disused = any_(*[has("disused:" + k) for k in ["amenity", "tourism", "leisure", "railway"]], set_flag(t("disused")))
    return (
        f"CASE WHEN {has('renovation')} THEN 'renovation' WHEN {recon} THEN 'reconstruction' "
        f"WHEN {has('temporary:closure')} OR {has('reopening_date')} THEN 'temporary_closure' "
        f"WHEN {disused} THEN 'renovation' END"
    )


LIFECYCLE_STATE = _lifecycle_sql()


def lifecycle_state() -> Column:
    return col(LIFECYCLE_STATE)


def operating_status_sql(is_temp_closed: str) -> str:
    return f"CASE WHEN {is_temp_closed} THEN 'temporarily_unavailable' ELSE 'active' END"


def navigation_relevant_sql(is_temp_closed: str) -> str:
    return f"CASE WHEN {is_temp_closed} THEN true END"


def access_type_sql(amenity: str, entrance: str, railway: str, member_role: str, parent_kind: str) -> str:
    """Entrance and access-point class: parking, transit, delivery, emergency, pedestrian or access."""
    role = isin(member_role, V.ACCESS_ROLES)
    return (
        f"CASE WHEN {amenity} = 'parking_entrance' THEN 'parking' "
        f"WHEN {railway} = 'subway_entrance' THEN 'transit' "
        f"WHEN {entrance} IS NOT NULL THEN CASE WHEN {entrance} IN ('service', 'delivery') THEN 'delivery' "
        f"WHEN {entrance} IN ('emergency', 'exit') THEN 'emergency' ELSE 'pedestrian' END "
        f"WHEN {role} AND {parent_kind} = 'parking' THEN 'parking' "
        f"WHEN {role} THEN 'access' END"
    )


def access_type(amenity: str, entrance: str, railway: str, member_role: str, parent_kind: str) -> Column:
    return col(access_type_sql(amenity, entrance, railway, member_role, parent_kind))


DECAY_SIGNAL = any_(
    set_flag(t("disused")), set_flag(t("abandoned")), has("end_date"), key_prefix(V.DECAY_KEY_PREFIXES)
)
