"""Declared schemas of the source tables and of the published cube."""

from collections.abc import Collection

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from studytide.columns import CONTEXT_IDS, CONTEXT_NAMES, COUNTERS, METRICS

BOOL = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
TEXT = StringType()
TIMESTAMP_NTZ = (
    TimestampNTZType()
)  # UTC wall-clock times, so results do not depend on the session time zone


class SchemaError(ValueError):
    """Raised when columns or data types do not match the declared schema."""


def build_schema(required: Collection[str] = (), **columns: DataType) -> StructType:
    """Build a schema from the given columns, in order. Columns listed in ``required`` are non-nullable."""
    return StructType(
        [
            StructField(name, dtype, name not in required)
            for name, dtype in columns.items()
        ]
    )


def check_schema(
    actual: StructType,
    expected: StructType,
    description: str,
    allow_extra: bool = False,
) -> None:
    """Validate a schema, raising a ``SchemaError`` that lists every missing, mistyped or unexpected column."""
    actual_types = {field.name: field.dataType.simpleString() for field in actual}
    expected_types = {field.name: field.dataType.simpleString() for field in expected}
    errors = [
        f"{name} is missing" for name in expected_types if name not in actual_types
    ]
    errors += [
        f"{name} is {actual_types[name]}, not {dtype}"
        for name, dtype in expected_types.items()
        if actual_types.get(name, dtype) != dtype
    ]
    if not allow_extra:
        errors += [
            f"{name} is not declared"
            for name in actual_types
            if name not in expected_types
        ]
    if errors:
        raise SchemaError(f"{description}: {'; '.join(errors)}")


_CONTEXT_ID_COLUMNS = dict.fromkeys(CONTEXT_IDS, LONG)

# The operational tables replicated from the platform.
REPLICA_SCHEMAS = {
    "environments": build_schema(id=LONG, name=TEXT, cliente=TEXT),
    "courses": build_schema(id=LONG, name=TEXT, environment_id=LONG, cliente=TEXT),
    "spaces": build_schema(id=LONG, name=TEXT, course_id=LONG, cliente=TEXT),
    "subjects": build_schema(
        id=LONG, name=TEXT, space_id=LONG, parent_id=LONG, cliente=TEXT
    ),
    "lectures": build_schema(
        id=LONG,
        name=TEXT,
        subject_id=LONG,
        lectureable_type=TEXT,
        lectureable_id=LONG,
        cliente=TEXT,
    ),
    "users": build_schema(
        id=LONG,
        name=TEXT,
        created_at=TIMESTAMP_NTZ,
        updated_at=TIMESTAMP_NTZ,
        removed=BOOL,
        login_count=LONG,
        cliente=TEXT,
    ),
    "user_space_associations": build_schema(user_id=LONG, space_id=LONG, cliente=TEXT),
    "user_environment_associations": build_schema(
        user_id=LONG, environment_id=LONG, role=TEXT, cliente=TEXT
    ),
    "results": build_schema(
        id=LONG,
        user_id=LONG,
        exercise_id=LONG,
        created_at=TIMESTAMP_NTZ,
        synced_at=TIMESTAMP_NTZ,
        cliente=TEXT,
    ),
    "cubo_comentarios": build_schema(
        client=TEXT,
        user_id=LONG,
        **_CONTEXT_ID_COLUMNS,
        interaction_date=DATE,
        **dict.fromkeys(COUNTERS, LONG),
        synced_at=TIMESTAMP_NTZ,
    ),
    "statuses": build_schema(
        id=LONG,
        in_response_to_id=LONG,
        type=TEXT,
        statusable_type=TEXT,
        statusable_id=LONG,
        user_id=LONG,
        text=TEXT,
        created_at=TIMESTAMP_NTZ,
        synced_at=TIMESTAMP_NTZ,
        cliente=TEXT,
    ),
}

# Labelled data from previous years. Each row describes one learner in one hierarchy node and period.
HISTORY_SCHEMA = build_schema(
    row_id=LONG,
    cliente=TEXT,
    user_id=LONG,
    **_CONTEXT_ID_COLUMNS,
    nivel_agregacao=TEXT,
    tipo_agregacao_data=TEXT,
    data_inicio=DATE,
    data_fim=DATE,
    **dict.fromkeys(METRICS, LONG),
    performance_rate=DOUBLE,
    categoria_engajamento=TEXT,
    data_classificacao=DATE,
)

SOURCE_SCHEMAS = {**REPLICA_SCHEMAS, "engagement_history": HISTORY_SCHEMA}

CUBE_SCHEMA = build_schema(
    cliente=TEXT,
    user_id=LONG,
    **_CONTEXT_ID_COLUMNS,
    nivel_agregacao=TEXT,
    tipo_agregacao_data=TEXT,
    user_name=TEXT,
    **dict.fromkeys(CONTEXT_NAMES, TEXT),
    data_inicio=DATE,
    data_fim=DATE,
    **dict.fromkeys(METRICS, LONG),
    conclusion_percent=DOUBLE,
    categoria_engajamento=TEXT,
    data_classificacao=DATE,
)
