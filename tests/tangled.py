"""Generate small synthetic tables with low-cardinality random values to force collisions.

Every nullable column includes nulls, every non-unique key has duplicates, and IDs are chosen so
that distinct composite keys collide when concatenated.
"""

from datetime import datetime, timedelta
from decimal import Decimal
from random import Random

from merchfeed.vocabulary import CODED_ATTRIBUTES

WATERMARK = datetime(2024, 6, 10, 2)
TIMES = [
    None,
    datetime(2024, 3, 10, 2, 15),
    datetime(2024, 3, 10, 2, 45),
    WATERMARK,
    WATERMARK + timedelta(seconds=1),
    WATERMARK + timedelta(minutes=30, seconds=2),
    datetime(2024, 6, 16),
    datetime(2024, 6, 20, 12),
    datetime(2024, 7, 1),
    datetime(2024, 7, 2),
]
# Synthetic strings covering edge cases in CSV handling, date parsing and sort order.
TEXTS = [
    *(None, "", " ", "plain", "Plain ", "é", "\uff5e", "\U0001f9f5"),
    *(
        'a "quoted", \\ word',
        "two\nlines\r\n",
        "\ttab",
        "S-M-L",
        "--",
        "5-apr-24",
        "31-FEB-24",
    ),
    *(
        "4/5/2024",
        " 4/5/2024",
        "4/5/24",
        "2/30/2024",
        "4/5/2024, 1:02:03 PM",
        "4/5/2024 13:02",
    ),
]
CHOICES = ["A", "A", "B", "C", "2A", " A", "a", "-JAN-24", "", None]
STYLES = ["S1", "S2", "S3", " S1", None]
COLORS = ["RED", "TAN", "red", ""]
SEASONS = [
    (1, "2024", "FALL", "FA24", "Y", "Y"),
    (2, "2025", "SPRING", "SP25", "Y", "Y"),
    (3, "2025", "SPRING", "SP25C", "Y", "N"),
    (4, "2025", "SPRING", "SP25D", "Y", "N"),
    (5, "2026", "", None, "Y", "N"),
    (6, "2024", "FALL", "FA24X", "Y", None),
    (7, "2024", "FALL", "FA24Y", "y", "N"),
    (8, "2023", "FALL", "FA23", None, ""),
]
# Workbook 13 has cells but no row in `workbooks`. The concatenated key of row (19, 99999)
# collides with that of a delete notice for workbook 1.
WORKBOOK_SEASONS = {
    1: 1,
    11: 1,
    12: 1,
    19: 1,
    111: 3,
    2: 2,
    21: 3,
    22: 5,
    3: 6,
    31: 7,
    4: 99,
    5: 1,
}
ROW_IDS = [0, 1, 2, 3, 11, 12, 21, 23, 111, 99999, 999999]
FIELD_MAP = [
    (1, "Style__c", 10, "Y", "N"),
    (2, "Color__c", 11, "N", None),
    (3, "Planning_Choice__c", 137, "N", "N"),
    (6, "Generic__c", 12, "Y", "N"),
    (6, "Generic__c", 12, "Y", "N"),
    (41, "Exit__c", 80, "Y", "Y"),
    (42, "Exit__c", 80, None, "N"),
    (42, "Second_Name__c", None, "N", "N"),
    (50, "Name", 5, "Y", "N"),
    (51, "Planning_Choice__c", 7, "Y", "N"),
    (52, "Brand__c", 991, "N", "Y"),
    (95, None, None, "Y", "Y"),
    (95, "", 3, "N", "N"),
    (184, "Stores__c", 20, "N", "Y"),
]
ARTICLE_NUMBERS = [f"{number:06}" for number in range(40)] + ["A7"]
CODES = ["c1", "c1", "c2", "c3", " c1", "", None]
AMOUNTS = [None, Decimal("0.000"), Decimal("9.950"), Decimal("24.500")]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for all input tables, keyed by table name."""
    rng = Random(seed)
    tables = {**_generate_planning_tables(rng), **_generate_article_tables(rng)}
    for name in (
        "mat_cells",
        "adoption_ledger",
        "mat_reporting",
        "stylecolors",
        "article_chars",
    ):
        tables[name] += rng.sample(tables[name], len(tables[name]) // 20)
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _generate_random_rows(rng: Random, num_rows: int, **columns) -> list[dict]:
    """Generate rows by sampling each column from its list. Non-list values are constants."""
    return [
        {
            name: rng.choice(v) if isinstance(v, list) else v
            for name, v in columns.items()
        }
        for _ in range(num_rows)
    ]


def _rows_to_dicts(column_names: str, rows: list[tuple]) -> list[dict]:
    return [dict(zip(column_names.split(), row)) for row in rows]


def _generate_planning_tables(rng: Random) -> dict[str, list[dict]]:
    workbook_ids = [*WORKBOOK_SEASONS, 13]
    dense_counts = [1] * 12 + [0, 2, 2]
    sparse_counts = [0] * 7 + [1]
    field_specs = {
        1: (dense_counts, ["S1"] * 9 + STYLES),
        2: (dense_counts, ["RED"] * 9 + COLORS),
        3: ([0, 0, *dense_counts], CHOICES),
        6: (dense_counts, ["G1", "G1", "G2", "G3 ", " ", None]),
        51: (sparse_counts, CHOICES),
        184: (dense_counts, TEXTS),
        **dict.fromkeys((41, 42, 130), ([0, 1, 2], TEXTS)),
        **dict.fromkeys((50, 52, 95, 185, 186, 200), (sparse_counts, TEXTS)),
    }
    date_columns = {"create_date": TIMES[:4], "modified_date": TIMES}
    cells = [
        {
            "magtemplates_id": workbook_id,
            "row_id": row_id,
            "fields_id": field_id,
            **cell,
        }
        for workbook_id in workbook_ids
        for row_id in ROW_IDS
        for field_id, (version_counts, values) in field_specs.items()
        for cell in _generate_random_rows(
            rng, rng.choice(version_counts), fieldvalue=values, **date_columns
        )
    ]
    workbooks = []
    for workbook_id, season_id in WORKBOOK_SEASONS.items():
        _, year, name, shortname, *_ = SEASONS[(season_id - 1) % len(SEASONS)]
        workbooks += _generate_random_rows(
            rng,
            1,
            id=workbook_id,
            seasons_id=season_id,
            season_year=year,
            season_name=name,
            season_shortname=[shortname, None],
            **dict.fromkeys(("mag_id", "brand_id"), [1, 1, 2, 3, None]),
            **dict.fromkeys(("mag_name", "templates_name", "brand_name"), TEXTS),
        )
    sparse_values = [None, None, None, "", "x", "X ", "1-JAN-24", "S-M-L"]
    return {
        "mat_cells": cells,
        "workbooks": [*workbooks, {"id": 6}],
        "seasons": _rows_to_dicts(
            "id year name shortname track_delta initial_data_loaded", SEASONS
        ),
        "field_map": _rows_to_dicts(
            "fields_id sf_fieldname sort_order style_level text_date", FIELD_MAP
        ),
        "adoption_ledger": _generate_random_rows(
            rng,
            40,
            magtemplates_id=[1, 1, 11, 12, 19, 2, 21, 3, 31, 77],
            planning_choice=[*CHOICES, "gone", "lost"],
            date_created=TIMES[1:],
        ),
        "run_log": _rows_to_dicts(
            "id job runtime records",
            [
                (1, "adoption", TIMES[2], 5),
                (2, "adoption", WATERMARK, 5),
                (4, "adoption", TIMES[7], 5),
                (5, "articles", TIMES[7], 5),
                (7, "adoption", WATERMARK, 0),
                (8, "articles", WATERMARK, 0),
                (9, "Adoption", TIMES[1], 0),
            ],
        ),
        "mat_reporting": _generate_random_rows(
            rng,
            200,
            magtemplates_id=[*workbook_ids, 77, None],
            row_id=[*ROW_IDS, None],
            season_shortname=["SP25C", "SP25C", "SP25D", "FA24", "FA24Y", None],
            flex_year=["2024", "2025", "2026", None],
            flex_season=["FALL", "SPRING", ""],
            planning_choice=[*CHOICES, "B ", "other"],
            color_marketing_name=["Ruby", "Sand", " ", "", None],
            **dict.fromkeys(
                ("masterstyle_desc", "generic_desc", "shared_unique"), sparse_values
            ),
            **dict.fromkeys(
                ("category_desc", "store_colorway_size_run", "sea_size_run"),
                sparse_values,
            ),
            **dict.fromkeys(
                ("digital_clr_sz_prof_run", "china_color_size_run"), sparse_values
            ),
        ),
        "stylecolors": [
            *_rows_to_dicts(
                "zz_plmid zz_choiceid flex_year flex_season",
                [("S1", "RED", "2024", "FALL"), ("S1", "RED", "2025", "SPRING")],
            ),
            *_generate_random_rows(
                rng,
                30,
                zz_plmid=STYLES,
                zz_choiceid=COLORS,
                flex_year=["2024", "2025", "2026"],
                flex_season=["FALL", "SPRING", ""],
            ),
        ],
    }


def _generate_article_tables(rng: Random) -> dict[str, list[dict]]:
    article_numbers = ARTICLE_NUMBERS
    styles = ARTICLE_NUMBERS[:4]
    article_keys = [*article_numbers, " 000001", "unknown"]
    text_values = [None, "", "x", "X ", "é"]
    articles = _generate_random_rows(
        rng,
        len(article_numbers),
        attyp=["02"] * 8 + ["00", "01", "", None],
        zz_style=[*styles, *styles, "unknown", "", None],
        zz_choiceid=[*CHOICES, "B ", " "],
        **dict.fromkeys(("zz_choice", "zz_subclass1", "zz_subrand1"), CODES),
        **dict.fromkeys(("prdha", "matkl", "ean11"), text_values),
        **dict.fromkeys(("brgew", "ntgew"), AMOUNTS),
        last_update_ts=TIMES,
    )

    def make_characteristics(num_rows: int, **columns) -> list[dict]:
        common_columns = {
            "objek": article_keys,
            "objek_trim": [*article_keys, None],
            "last_update_ts": TIMES,
        }
        return _generate_random_rows(
            rng,
            num_rows,
            klart=["026", "026", "001", None],
            **common_columns,
            **columns,
        )

    def make_records(
        source: str, num_rows: int, *text_columns: str, **columns
    ) -> list[dict]:
        return _generate_random_rows(
            rng,
            num_rows,
            src=source,
            **dict.fromkeys(text_columns, text_values),
            **columns,
        )

    root_ids = ["r1", "r2", "r3", "r4", None]
    header_ids = ["h1", "h2", "h3", "h4", ""]
    instance_ids = [f"{number:020}" for number in range(6)]
    attribute_ids = [str(number) for number in range(len(CODED_ATTRIBUTES))]
    counters = ["0001", "0002", "1234"]
    raw_counters = ["1", "0002", "12345", "9", "", None]
    attribute_names = [("cabn", *pair) for pair in zip(attribute_ids, CODED_ATTRIBUTES)]
    price_columns = {
        "vkorg": ["1108", "1200"],
        "status": ["A", "A", "I"],
        "kbetr": AMOUNTS,
    }
    return {
        "articles": [
            {"matnr": number, **article}
            for number, article in zip(article_numbers, articles)
        ],
        "article_chars": [
            *make_characteristics(
                60, atinn="MARKETPLACE", atwrt=["0001"] * 4 + ["0002", None]
            ),
            *make_characteristics(30, atinn="STYLE_LIFECYCLE", atwrt=text_values),
            *make_characteristics(50, atinn="SIZE", atwrt=CODES),
            *make_characteristics(
                160, atinn=[*CODED_ATTRIBUTES, "CARE_CH"], atzhl=raw_counters
            ),
        ],
        "master_records": [
            *make_records("mamt", 8, "maktm", matnr=styles, spras=["E", "E", "E", "D"]),
            *make_records(
                "makt", 7, "maktx", matnr=styles, spras=["E", "E", "E", None]
            ),
            *make_records(
                "artmas",
                35,
                "zz_collect",
                "zz_cmname",
                matnr=article_keys,
                zz_ptrnfmly=CODES,
            ),
            *make_records(
                "artmas", 5, "zz_plcycle", "zz_fabfam", "zz_colfam", matnr=article_keys
            ),
            *make_records(
                "artmas", 5, "zz_planorg1", "zz_prmpoffic", matnr=article_keys
            ),
            *make_records("price", 90, matnr=article_keys, **price_columns),
            *make_records(
                "estmj",
                70,
                matnr=[*article_keys, None],
                recnroot=root_ids,
                upddat=TIMES[:3],
            ),
            *make_records("estvh", 9, recn=header_ids, recnroot=root_ids),
            *make_records("estva", 12, recn=instance_ids, recntvh=header_ids),
            *make_records(
                "estdf",
                12,
                recnmst=instance_ids,
                textcat=["Z_INT_FB_P", "Z_INT_FB_P", "OTHER"],
                header=[None, "", "cotton", "Wool", "\U0001f9f5" * 1200],
            ),
            *make_records(
                "ausp_ehs",
                14,
                objek=[f"{instance_id}0001" for instance_id in instance_ids],
                atinn=["Z_INT_LANG"] * 4 + ["OTHER"],
                atwrt=["EN", "EN", "FR"],
            ),
        ],
        "code_lists": [
            *make_records(
                "brands", 5, id=[1, 2, 999999, None], name=["North", "4/5/2024", None]
            ),
            *_rows_to_dicts("src atinn atnam", attribute_names),
            *make_records("cabn", 1, atinn=attribute_ids, atnam=list(CODED_ATTRIBUTES)),
            *_rows_to_dicts(
                "src atinn atzhl",
                [("cawn", a, c) for a in attribute_ids for c in counters],
            ),
            *make_records("cawn", 1, atinn=attribute_ids, atzhl=counters),
            *make_records(
                "cawnt",
                20,
                "atwtb",
                atinn=attribute_ids,
                atzhl=counters,
                spras=["E", "F"],
            ),
            *make_records(
                "hierarchy",
                3,
                "zz_sector",
                "zz_category",
                "zz_cat_desc",
                zz_subclass=CODES,
            ),
            *make_records(
                "hierarchy", 1, "zz_sec_desc", "zz_class_desc", zz_subclass=CODES
            ),
            *make_records("size", 4, "zz_size1", "zz_size2", zz_size=CODES),
            *make_records("subbrand", 3, "descr", zz_subrand1=CODES),
            *make_records("subclass", 3, zz_subclass1=CODES),
            *make_records("color", 2, zz_color="c2"),
            *make_records("masterstyle", 2, zz_ptrnfmly="c1"),
        ],
    }
