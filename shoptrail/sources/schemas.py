"""Schema definitions and validation for the input tables."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TEXT = StringType()
_LONG = LongType()
_INT = IntegerType()
_FLAG = BooleanType()
_TIME = TimestampType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    "user_visit_action": _build_schema(
        date=_TEXT,
        user_id=_LONG,
        session_id=_TEXT,
        page_id=_LONG,
        action_time=_TEXT,
        search_keyword=_TEXT,
        click_category_id=_LONG,
        click_product_id=_LONG,
        order_category_ids=_TEXT,
        order_product_ids=_TEXT,
        pay_category_ids=_TEXT,
        pay_product_ids=_TEXT,
        city_id=_LONG,
    ),
    "user_info": _build_schema(
        user_id=_LONG,
        username=_TEXT,
        name=_TEXT,
        age=_INT,
        professional=_TEXT,
        gender=_TEXT,
    ),
    "product_info": _build_schema(
        product_id=_LONG, product_name=_TEXT, extend_info=_TEXT
    ),
    "city_info": _build_schema(city_id=_LONG, city_name=_TEXT, area=_TEXT),
    "task_conditions": _build_schema(task_id=_TEXT, params=_TEXT),
    "ads_log": _build_schema(
        record_id=_LONG, shard=_INT, arrival_time=_TIME, value=_TEXT
    ),
    "blacklist_edits": _build_schema(
        edit_id=_LONG, userid=_TEXT, banned=_FLAG, edited_at=_TIME
    ),
    "carried_counters": _build_schema(counter_field=_TEXT, counter_value=_LONG),
    "fraud_reviews": _build_schema(userid=_TEXT, is_fraud=_FLAG, reviewed_at=_TIME),
}

SHOP_TABLES = ("user_visit_action", "user_info", "product_info", "city_info")


class SchemaError(ValueError):
    """Raised when a stored table doesn't match its declared schema."""


def check_schema(table: str, actual_schema: StructType) -> None:
    """Raise ``SchemaError`` if a declared column is missing or mistyped. Column order and extra columns are ignored."""
    actual_types = {field.name: field.dataType for field in actual_schema}
    errors = [
        (
            f"{field.name} is {actual_types[field.name].simpleString()}, not {field.dataType.simpleString()}"
            if field.name in actual_types
            else f"{field.name} is missing"
        )
        for field in SCHEMAS[table]
        if actual_types.get(field.name) != field.dataType
    ]
    if errors:
        raise SchemaError(f"{table}: {'; '.join(errors)}")
