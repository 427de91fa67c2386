"""Builders for synthetic planning data used in tests."""

from datetime import datetime

OLD_TIME = datetime(2024, 1, 1)
WATERMARK = datetime(2024, 6, 1)
RECENT_TIME = datetime(2024, 6, 20)
RUN_TIME = datetime(2024, 7, 1)

DELTA_SEASON, INITIAL_SEASON = 1, 2
SEASONS = {
    DELTA_SEASON: {"year": "2024", "name": "FALL", "shortname": "FA24"},
    INITIAL_SEASON: {"year": "2025", "name": "FALL", "shortname": "FA25"},
}


def make_cell(
    workbook_id, row_id, field_id, value, modified=OLD_TIME, created=OLD_TIME
) -> dict:
    return {
        "magtemplates_id": workbook_id,
        "row_id": row_id,
        "fields_id": field_id,
        "fieldvalue": value,
        "create_date": created,
        "modified_date": modified,
    }


def make_adopted_row(
    workbook_id, row_id, choice, note="changed", changed=RECENT_TIME
) -> list[dict]:
    """Build an adopted row's cells, with the note modified at `changed` and the rest at `OLD_TIME`."""
    field_values = {1: "S1", 2: "RED", 3: choice, 6: "G1", 184: "4/5/2024"}
    old_cells = [
        make_cell(workbook_id, row_id, field_id, value)
        for field_id, value in field_values.items()
        if value
    ]
    return [*old_cells, make_cell(workbook_id, row_id, 77, note, changed)]


def make_ledger_entry(workbook_id, choice) -> dict:
    return {
        "magtemplates_id": workbook_id,
        "planning_choice": choice,
        "date_created": OLD_TIME,
    }


def make_planning_tables(
    cells: list[dict], initial: tuple[int, ...] = (), **extra_tables
) -> dict:
    """Build input tables for `cells`. Workbooks use the delta season unless listed in `initial`."""
    workbook_ids = sorted({cell["magtemplates_id"] for cell in cells})
    season_by_workbook = {
        i: INITIAL_SEASON if i in initial else DELTA_SEASON for i in workbook_ids
    }
    field_names = {
        3: "Planning_Choice__c",
        6: "Generic__c",
        77: "Note__c",
        184: "Stamp__c",
    }
    return {
        "mat_cells": cells,
        "workbooks": [
            {
                "id": workbook_id,
                "seasons_id": season_id,
                **{
                    f"season_{key}": SEASONS[season_id][key]
                    for key in ("year", "name", "shortname")
                },
            }
            for workbook_id, season_id in season_by_workbook.items()
        ],
        "seasons": [
            {
                "id": season_id,
                "track_delta": "Y",
                "initial_data_loaded": loaded_flag,
                **SEASONS[season_id],
            }
            for season_id, loaded_flag in ((DELTA_SEASON, "Y"), (INITIAL_SEASON, "N"))
        ],
        "field_map": [
            {
                "fields_id": field_id,
                "sf_fieldname": name,
                "text_date": "Y" if field_id == 184 else "N",
            }
            for field_id, name in field_names.items()
        ],
        "stylecolors": [
            {
                "zz_plmid": "S1",
                "zz_choiceid": "RED",
                "flex_year": year,
                "flex_season": "FALL",
            }
            for year in ("2024", "2025")
        ],
        "mat_reporting": [
            {
                "magtemplates_id": cell["magtemplates_id"],
                "row_id": cell["row_id"],
                "season_shortname": "FA25",
                "color_marketing_name": "Ruby",
            }
            for cell in cells
            if cell["magtemplates_id"] in initial and cell["fields_id"] == 6
        ],
        "run_log": [
            {"id": 1, "job": "adoption", "runtime": WATERMARK, "records": 0},
            {"id": 2, "job": "articles", "runtime": WATERMARK, "records": 0},
        ],
        **extra_tables,
    }
