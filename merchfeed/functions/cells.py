"""Column expressions for workbook cells and the records staged from them."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from merchfeed.vocabulary import RecordType

WORKBOOK_ID = "magtemplates_id"
ROW_KEY = (WORKBOOK_ID, "row_id")
CELL_KEY = (*ROW_KEY, "fields_id")

# A planning choice's name in the target system: the workbook id followed by the value, if any.
CHOICE_NAME_EXPR = f"concat_ws('', string({WORKBOOK_ID}), fieldvalue)"


def is_in_fields(*field_ids: int) -> Column:
    """Check whether a cell belongs to one of the given fields."""
    return F.expr(_build_field_predicate(field_ids))


def filled(*field_ids: int) -> Column:
    """Check whether a cell belongs to one of the given fields and has a non-null value."""
    return F.expr(f"{_build_field_predicate(field_ids)} AND fieldvalue IS NOT NULL")


def get_field_value(*field_ids: int) -> Column:
    """Return a cell's value if it belongs to one of the given fields, otherwise null."""
    return F.expr(f"if({_build_field_predicate(field_ids)}, fieldvalue, null)")


def is_record_kind(*record_types: RecordType) -> Column:
    """Check whether a staged record's name matches one of `record_types`; null if it has no name."""
    return F.col("sf_fieldname").isin(
        *(record_type.name for record_type in record_types)
    )


def build_row_tag(exact: bool = False) -> Column:
    """Concatenate the workbook id and row id into a string tag.

    The legacy export uses no delimiter, so rows (1, 23) and (12, 3) collide.
    Setting `exact` adds a delimiter, which makes the tag unique per row.
    """
    return F.expr(
        f"concat({WORKBOOK_ID}, '/', row_id)"
        if exact
        else f"concat({WORKBOOK_ID}, row_id)"
    )


def hash_row_key() -> Column:
    """Hash the workbook id and row id, for filters that tolerate false positives."""
    return F.xxhash64(*ROW_KEY)


def _build_field_predicate(field_ids: tuple[int, ...]) -> str:
    return f"fields_id IN ({', '.join(map(str, field_ids))})"
