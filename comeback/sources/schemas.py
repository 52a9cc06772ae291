"""Input table schemas and schema validation."""

from collections.abc import Iterable, Iterator

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

TEXT = StringType()
INTEGER = LongType()
REAL = DoubleType()

# Stored timestamps are UTC. Reading them as instants keeps them correct in any session time zone.
TIMESTAMP = TimestampType()


class SchemaError(ValueError):
    """Raised when a required field is missing or has the wrong type."""


def _struct_type(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


_VISIT_KEY_FIELDS = {"fullvisitorid": TEXT, "visitid": INTEGER}
_VISIT_FIELDS = {
    **_VISIT_KEY_FIELDS,
    "visitstarttime": INTEGER,
    "date": TEXT,
    "channelgrouping": TEXT,
}
TOTALS_FIELDS = dict.fromkeys(
    ["transactions", "newvisits", "bounces", "timeonsite", "pageviews"], INTEGER
)
PRODUCT_FIELDS = {
    "v2productname": TEXT,
    "v2productcategory": TEXT,
    "productquantity": INTEGER,
    "localproductrevenue": INTEGER,
}


def session_schema(product_fields: Iterable[str] = PRODUCT_FIELDS) -> StructType:
    """Build the nested session schema (visit > hits > products) with the given product fields."""
    product_type = _struct_type(
        **{name: PRODUCT_FIELDS[name] for name in product_fields}
    )
    hit_type = _struct_type(
        ecommerceaction=_struct_type(action_type=TEXT), product=ArrayType(product_type)
    )
    return _struct_type(
        **_VISIT_FIELDS,
        totals=_struct_type(**TOTALS_FIELDS),
        trafficsource=_struct_type(source=TEXT, medium=TEXT),
        device=_struct_type(devicecategory=TEXT),
        geonetwork=_struct_type(country=TEXT),
        hits=ArrayType(hit_type),
    )


SESSION_SCHEMA = session_schema()

_NETWORK_INPUT_SCHEMA = _struct_type(feature=TEXT, level=TEXT, center=REAL, spread=REAL)
_NETWORK_LAYER_SCHEMA = _struct_type(
    activation=TEXT, bias=ArrayType(REAL), weights=ArrayType(ArrayType(REAL))
)
_TREE_NODE_SCHEMA = _struct_type(
    feature=TEXT,
    threshold=REAL,
    levels=ArrayType(TEXT),
    null_left=BooleanType(),
    left_node=INTEGER,
    right_node=INTEGER,
    leaf=REAL,
)

SCHEMAS = {
    "web_sessions": SESSION_SCHEMA,
    "session_updates": StructType(
        [*_struct_type(update_id=INTEGER, received_at=TIMESTAMP), *SESSION_SCHEMA]
    ),
    "session_exports": _struct_type(
        line_id=INTEGER, received_at=TIMESTAMP, payload=TEXT
    ),
    "visit_log": _struct_type(
        **_VISIT_FIELDS,
        **TOTALS_FIELDS,
        source=TEXT,
        medium=TEXT,
        devicecategory=TEXT,
        country=TEXT,
    ),
    "hit_log": _struct_type(
        **_VISIT_KEY_FIELDS, hitnumber=INTEGER, hit_time=TIMESTAMP, action_type=TEXT
    ),
    "product_log": _struct_type(
        **_VISIT_KEY_FIELDS, hitnumber=INTEGER, linenumber=INTEGER, **PRODUCT_FIELDS
    ),
    "outside_scores": _struct_type(
        **_VISIT_KEY_FIELDS, model=TEXT, score=REAL, scored_at=TIMESTAMP
    ),
    "imported_networks": _struct_type(
        model=TEXT,
        inputs=ArrayType(_NETWORK_INPUT_SCHEMA),
        layers=ArrayType(_NETWORK_LAYER_SCHEMA),
    ),
    "imported_trees": _struct_type(
        tree_id=INTEGER, model=TEXT, nodes=ArrayType(_TREE_NODE_SCHEMA)
    ),
}


def check_schema(name: str, actual: StructType, expected: StructType) -> None:
    """Raise `SchemaError` listing every expected field that is missing or has the wrong type.

    Field names are matched case-insensitively, and extra fields are allowed.
    """
    mismatches = list(_iter_schema_mismatches(actual, expected, path=""))
    if mismatches:
        raise SchemaError(f"{name} does not match its schema: {'; '.join(mismatches)}")


def _iter_schema_mismatches(
    actual: DataType, expected: DataType, path: str
) -> Iterator[str]:
    match actual, expected:
        case StructType(), StructType():
            actual_types = {field.name.lower(): field.dataType for field in actual}
            for field in expected:
                field_path = f"{path}.{field.name}" if path else field.name
                if field.name in actual_types:
                    yield from _iter_schema_mismatches(
                        actual_types[field.name], field.dataType, field_path
                    )
                else:
                    yield f"{field_path} is missing"
        case ArrayType(), ArrayType():
            yield from _iter_schema_mismatches(
                actual.elementType, expected.elementType, f"{path}[]"
            )
        case TimestampNTZType(), TimestampType():
            return
        case _ if actual != expected:
            yield f"{path} is {actual.simpleString()}, expected {expected.simpleString()}"
