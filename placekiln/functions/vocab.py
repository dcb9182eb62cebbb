"""Tag vocabularies that decide admission, categories, lifecycle and scoring.

Each list is data that must match the established OpenStreetMap-to-places conventions exactly;
they are kept together here, in their natural order, so the rules that use them stay readable.
"""

# Amenity values that are street furniture, never a place of their own.
MICRO_AMENITIES = [
    "bench", "waste_basket", "shelter", "grit_bin", "hunting_stand", "feeding_place",
    "waste_disposal", "ticket_validator", "vending_machine",
]

# Values of `information` that mark an outdoor board, signpost or map rather than an office.
INFO_BOARD_TYPES = [
    "board", "guidepost", "map", "terminal", "audioguide", "tactile_map", "tactile_model",
    "route_marker", "signpost",
]

# Small technical man_made objects (cameras, manholes, survey points, ...).
MICRO_MAN_MADE = [
    "surveillance", "survey_point", "manhole", "pipeline", "pumping_station", "cutline", "dyke",
    "embankment", "clearcut", "flagpole", "planter", "street_cabinet", "water_tap",
    "insect_hotel", "telephone_box",
]

# Keys that make a feature a place, whatever their value, and keys that do so with a name or brand.
PLACE_KEYS = ["amenity", "shop", "tourism", "leisure", "office", "craft", "healthcare", "railway", "aeroway"]
NAMED_PLACE_KEYS = ["historic", "company", "man_made"]
# Keys of businesses and sights, which count even beside street furniture.
BUSINESS_KEYS = ["shop", "office", "craft", "company", "healthcare", "historic"]

# Amenities that are public-service targets even when unnamed.
UTILITY_AMENITIES = [
    "post_box", "toilets", "charging_station", "parking", "parking_entrance", "parcel_locker",
    "atm", "drinking_water", "recycling", "taxi",
]
UTILITY_HIGHWAYS = ["rest_area", "services"]

# Landmark classes that stay relevant for navigation while temporarily closed.
LANDMARK_CLASSES = {
    "amenity": [
        "theatre", "theater", "museum", "hospital", "university", "college", "stadium",
        "sports_centre", "arts_centre", "library", "townhall", "courthouse", "concert_hall",
        "opera_house", "planetarium", "convention_center", "ferry_terminal",
    ],
    "tourism": ["theme_park", "zoo", "aquarium"],
    "leisure": ["stadium", "sports_centre", "water_park"],
    "railway": ["station"],
    "aeroway": ["aerodrome"],
}
# Tags that tell a well-known place from any other of its name.
IDENTITY_TAGS = ["wikidata", "wikipedia", "operator", "brand", "addr:street", "addr:postcode", "addr:city"]
# Tags that announce a closure for a time.
CLOSURE_TAGS = ["renovation", "temporary:closure", "reopening_date"]
# Key prefixes that mark a feature as destroyed or removed (it is then no landmark).
DESTROYED_KEY_PREFIXES = ["demolished:", "razed:", "removed:", "abandoned:", "was:"]
# Lifecycle prefixes whose class values stand in for a missing main tag.
LIFECYCLE_PREFIXES = ["disused:", "construction:"]

# Named areas people search for, by key.
SEARCH_AREA_CLASSES = {
    "landuse": [
        "cemetery", "recreation_ground", "village_green", "allotments", "winter_sports", "quarry",
        "orchard", "vineyard", "military",
    ],
    "leisure": [
        "park", "nature_reserve", "common", "garden", "golf_course", "marina", "stadium",
        "sports_centre", "pitch", "track", "water_park", "beach_resort", "disc_golf_course",
        "miniature_golf", "dog_park", "recreation_ground",
    ],
    "amenity": [
        "university", "college", "school", "hospital", "grave_yard", "place_of_worship",
        "community_centre", "arts_centre", "events_venue", "marketplace", "exhibition_centre",
    ],
    "tourism": [
        "attraction", "theme_park", "zoo", "aquarium", "picnic_site", "camp_site", "caravan_site",
    ],
    "historic": [
        "monument", "memorial", "castle", "archaeological_site", "ruins", "fort", "battlefield",
    ],
}
# Landuse values that veto a search area (technical or residential land).
NON_SEARCH_LANDUSE = [
    "residential", "industrial", "commercial", "construction", "farmland", "farmyard", "forest",
    "grass", "meadow", "scrub", "heath", "basin", "reservoir", "railway", "brownfield",
    "greenfield", "landfill", "depot", "garages",
]

# Building types that make a named building a place on their own.
FUNCTIONAL_BUILDINGS = [
    "office", "school", "kindergarten", "college", "university", "hospital", "civic",
    "government", "fire_station", "train_station", "transportation", "hotel", "sports_hall",
    "stadium", "retail", "commercial", "industrial", "warehouse",
]

# Natural features that count as places when named.
NAMED_NATURAL = [
    "peak", "volcano", "water", "spring", "hot_spring", "geyser", "cave_entrance", "beach",
    "cliff", "bay", "cape", "peninsula", "valley", "gorge", "glacier", "waterfall", "rock",
    "stone", "bare_rock", "sinkhole", "dune", "desert", "wood", "tree",
]

# Contact tags whose non-blank value corroborates a name.
CORROBORATING_TAGS = [
    "website", "contact:website", "phone", "contact:phone", "email", "contact:email", "wikidata",
]

# Class tags whose absence lets a corroborated feature be treated as an office.
OFFICE_INFERENCE_BLOCKERS = [
    "amenity", "shop", "tourism", "leisure", "craft", "healthcare", "historic", "natural",
    "railway", "aeroway", "man_made",
]

# `company` values that denote a software or IT business.
IT_COMPANY_VALUES = [
    "software_development", "it", "software", "technology", "tech", "web_development", "computer",
]

# `information` values of a staffed visitor centre, and name patterns (lower case, SQL LIKE) of one.
VISITOR_CENTRE_INFORMATION = ["office", "visitor_centre", "visitor_center"]
VISITOR_CENTRE_NAME_PATTERNS = [
    "%office du tourisme%", "%tourist%info%", "%fremdenverkehr%", "%visitor%cent%",
    "%syndicat d'initiative%",
]

# `name:<suffix>` keys that are not languages.
NON_LANGUAGE_NAME_SUFFIXES = [
    "etymology", "source", "botanical", "prefix", "genitive", "left", "right", "signed",
]

# Name-rule key stems and the rule variant each gives.
NAME_RULE_VARIANTS = [
    ("alt_name", "alternate"),
    ("nickname", "alternate"),
    ("official_name", "official"),
    ("short_name", "short"),
    ("loc_name", "local"),
    ("reg_name", "regional"),
    ("int_name", "international"),
]

# Social platforms: contact keys in order of precedence and the profile URL prefix.
SOCIAL_PLATFORMS = [
    (["contact:facebook", "facebook"], "https://www.facebook.com/"),
    (["contact:instagram", "instagram"], "https://www.instagram.com/"),
    (["contact:twitter", "contact:x", "twitter"], "https://x.com/"),
    (["contact:linkedin", "linkedin"], "https://www.linkedin.com/company/"),
    (["contact:youtube", "youtube"], "https://www.youtube.com/"),
    (["contact:tiktok", "tiktok"], "https://www.tiktok.com/@"),
]
SOCIAL_DOMAINS = [
    "facebook.com/", "instagram.com/", "twitter.com/", "x.com/", "linkedin.com/", "youtube.com/",
    "tiktok.com/",
]

# Words in note/fixme tags that say a place is gone (English and German).
CLOSURE_WORDS = [
    "geschlossen", "closed", "demolished", "abgerissen", "weg", "nicht mehr", "does not exist",
    "dauerhaft geschlossen", "permanently closed",
]
# Key prefixes that show a feature is no longer in use.
DECAY_KEY_PREFIXES = ["disused:", "abandoned:", "was:", "demolished:"]

# Member roles that mark an entrance or access point of a site.
ACCESS_ROLES = ["entrance", "exit", "entry", "access"]
# Member roles that stand for the whole site when electing its parent.
PARENT_ROLES = ["parking", "perimeter", "outer", "building", "site"]
# Relation types in order of preference when a member belongs to several relations.
RELATION_TYPE_PREFERENCE = ["site", "building", "associatedStreet", "cluster"]

# Provenance footer written with every places file (key, value).
PROVENANCE_STATIC = [
    ("source", "OpenStreetMap"),
    ("origin", "OpenStreetMap (https://www.openstreetmap.org)"),
    ("dataset", "OpenStreetMap POIs (Overture Places Schema Compatible)"),
    ("attribution", "© OpenStreetMap contributors"),
    ("attribution_url", "https://www.openstreetmap.org/copyright"),
    ("license", "ODbL-1.0 (https://opendatacommons.org/licenses/odbl/)"),
    ("license_url", "https://opendatacommons.org/licenses/odbl/"),
    ("copyright", "Data © OpenStreetMap contributors, licensed under Open Data Commons Open Database License 1.0 (ODbL)"),
    ("schema", "Overture Maps theme=places / type=place"),
    ("schema_url", "https://overturemaps.org/schema/"),
    ("schema_license", "CC-BY-4.0 (https://creativecommons.org/licenses/by/4.0/)"),
    ("schema_license_url", "https://creativecommons.org/licenses/by/4.0/"),
    ("schema_attribution", "Schema specification © Overture Maps Foundation, licensed under Creative Commons Attribution 4.0 International (CC-BY-4.0)"),
    ("compiler", "placekiln"),
]
PROVENANCE_RUN_KEYS = ["compiler_version", "country_code", "exported_at", "osm_data_timestamp"]

# Selectors of the element prefilter: keys kept with any value, and key=value lists.
PREFILTER_ANY_VALUE_KEYS = [
    "amenity", "shop", "tourism", "leisure", "office", "craft", "healthcare", "historic",
    "natural", "aeroway", "cuisine", "man_made", "disused:amenity", "construction:amenity",
    "disused:tourism", "construction:tourism", "disused:leisure", "construction:leisure",
]
PREFILTER_VALUES = {
    "highway": ["rest_area", "services"],
    "railway": ["station", "halt"],
    "emergency": ["defibrillator"],
    "building": [
        "church", "cathedral", "chapel", "mosque", "synagogue", "temple", "office", "school",
        "kindergarten", "college", "university", "hospital", "civic", "government",
        "fire_station", "train_station", "transportation", "hotel", "sports_hall", "stadium",
        "retail", "commercial", "industrial", "warehouse",
    ],
    "landuse": [
        "cemetery", "recreation_ground", "village_green", "allotments", "winter_sports", "quarry",
        "orchard", "vineyard", "military",
    ],
}
PREFILTER_RELATION_TYPES = ["site", "parking"]

# Tags kept in the landmark dataset's JSON projection (plus every `name:*` key).
LANDMARK_TAG_WHITELIST = [
    "name", "alt_name", "official_name", "short_name", "old_name", "int_name", "nat_name",
    "loc_name", "wikidata", "wikipedia", "brand:wikidata", "operator:wikidata", "iata", "icao",
    "ref", "uic_ref", "ibnr", "network", "aeroway", "railway", "amenity", "tourism", "historic",
    "leisure", "shop", "public_transport", "station", "building", "landuse", "brand", "operator",
    "addr:street", "addr:housenumber", "addr:postcode", "addr:city", "addr:country", "wheelchair",
    "opening_hours", "website", "phone", "level", "access",
]

# ISO 3166 country codes by continent; all others lie in Asia.
CONTINENTS = {
    "africa": "AO BF BI BJ BW CD CF CG CI CM CV DJ DZ EG EH ER ET GA GH GM GN GQ GW KE KM LR LS LY MA MG ML "
    "MR MU MW MZ NA NE NG RE RW SC SD SH SL SN SO SS ST SZ TD TG TN TZ UG YT ZA ZM ZW",
    "antarctica": "AQ BV GS HM TF",
    "europe": "AD AL AT AX BA BE BG BY CH CY CZ DE DK EE ES FI FO FR GB GG GI GR HR HU IE IM IS IT JE LI LT "
    "LU LV MC MD ME MK MT NL NO PL PT RO RS RU SE SI SJ SK SM UA VA XK",
    "north_america": "AG AI AW BB BL BM BQ BS BZ CA CR CU CW DM DO GD GL GP GT HN HT JM KN KY LC MF MQ MS MX "
    "NI PA PM PR SV SX TC TT US VC VG VI",
    "oceania": "AS AU CK FJ FM GU KI MH MP NC NF NR NU NZ PF PG PN PW SB TK TO TV UM VU WF WS",
    "south_america": "AR BO BR CL CO EC FK GF GY PE PY SR UY VE",
}
