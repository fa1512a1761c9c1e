"""Definitions of the thirteen warehouse tables, with their defaults, validation rules and foreign keys."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import DataType, DecimalType, StructType

from studytide.sources.schemas import (
    BOOL,
    TIMESTAMP_NTZ,
    DATE,
    INT,
    LONG,
    TEXT,
    build_schema,
)

KEY, ORIGIN = "warehouse_id", "id_origem"
MAX_TEXT_LENGTH = 100

GRADE = DecimalType(5, 2)

# Allowed values for the enum columns.
CALCULATIONS = ("sum", "average", "weighted")
RETAKE_CALCULATIONS = (*CALCULATIONS, "replace", "max")
SUBMISSION_STATES = ("assigned", "submitted", "pending", "graded")


@dataclass(frozen=True)
class Entity:
    """A warehouse table definition. Each row has a surrogate key and a natural key (tenant and source id).

    ``parents`` and ``links`` map foreign key columns to the tables they reference. A row whose parent is
    missing from the warehouse is rejected, while an unresolved link is stored as null. ``rules`` maps
    columns to SQL check constraints.
    """

    name: str
    attributes: Mapping[str, DataType]
    parents: Mapping[str, str] = field(default_factory=dict)
    links: Mapping[str, str] = field(default_factory=dict)
    rules: Mapping[str, str] = field(default_factory=dict)
    defaults: Mapping[str, object] = field(default_factory=dict)
    origin_type: DataType = LONG

    @property
    def foreign_keys(self) -> dict[str, str]:
        return {**self.parents, **self.links}

    @property
    def schema(self) -> StructType:
        key_fields = {KEY: LONG, "cliente": TEXT, ORIGIN: self.origin_type}
        return build_schema(
            required=key_fields,
            **key_fields,
            **self.attributes,
            **dict.fromkeys(self.foreign_keys, LONG),
        )


def _max_length_rules(*columns: str) -> dict[str, str]:
    return {column: f"length({column}) <= {MAX_TEXT_LENGTH}" for column in columns}


def _allowed_value_rules(**allowed: tuple[str, ...]) -> dict[str, str]:
    return {column: f"{column} in {values}" for column, values in allowed.items()}


_BASE_ATTRIBUTES = {"name": TEXT, "created_at": TIMESTAMP_NTZ}
_NAME_RULE = {"name": f"name is not null and length(name) <= {MAX_TEXT_LENGTH}"}
_AUDIT_ATTRIBUTES = {
    "created_at": TIMESTAMP_NTZ,
    "updated_at": TIMESTAMP_NTZ,
    "deleted_at": TIMESTAMP_NTZ,
}

ENVIRONMENTS = Entity("environments", _BASE_ATTRIBUTES, rules=_NAME_RULE)
COURSES = Entity(
    "courses", _BASE_ATTRIBUTES, {"environment_id": "environments"}, rules=_NAME_RULE
)
SPACES = Entity(
    "spaces",
    {**_BASE_ATTRIBUTES, "members_count": INT, "turn": TEXT},
    {"course_id": "courses"},
    rules=_NAME_RULE | _max_length_rules("turn"),
    defaults={"members_count": 0},
)
SUBJECTS = Entity(
    "subjects",
    {**_BASE_ATTRIBUTES, "is_root": BOOL},
    {"space_id": "spaces"},
    links={"parent_id": "subjects"},
    rules=_NAME_RULE,
    defaults={"is_root": True},
)
LECTURES = Entity(
    "lectures",
    {
        **_BASE_ATTRIBUTES,
        "view_count": INT,
        "lectureable_type": TEXT,
        "lectureable_id": LONG,
        "lecture_type": TEXT,
    },
    {"subject_id": "subjects"},
    rules=_NAME_RULE,
    defaults={"view_count": 0},
)
USERS = Entity(
    "users",
    {
        "first_name": TEXT,
        "last_name": TEXT,
        "gender": TEXT,
        "birthday": DATE,
        "removed": BOOL,
        "login_count": LONG,
        **dict.fromkeys(
            ("created_at", "updated_at", "last_login_at", "last_seen_at"), TIMESTAMP_NTZ
        ),
    },
    rules=_max_length_rules("first_name", "last_name", "gender"),
    defaults={"removed": False, "login_count": 0},
)
INTERACTION_TYPES = Entity("type_interaction", {"name": TEXT}, origin_type=TEXT)
INTERACTIONS = Entity(
    "fat_interaction",
    {
        "interaction_type": TEXT,
        "struct_interaction_type": TEXT,
        "struct_interaction_id": LONG,
        "in_response_to_type": TEXT,
        "created_at": TIMESTAMP_NTZ,
    },
    links={
        "in_response_to_id": "fat_interaction",
        "user_id": "users",
        "type_interaction_id": "type_interaction",
    },
)
FRIENDSHIPS = Entity(
    "friendships",
    {"status": TEXT, "requested_at": TIMESTAMP_NTZ, "accepted_at": TIMESTAMP_NTZ},
    {"user_id": "users", "friend_id": "users"},
    rules=_max_length_rules("status"),
)
GRADEBOOKS = Entity(
    "gradebooks",
    {"structure_type": TEXT, "structure_id": LONG, **_AUDIT_ATTRIBUTES},
    rules=_max_length_rules("structure_type"),
)
GRADE_GROUPS = Entity(
    "grade_groups",
    {
        "title": TEXT,
        "group_type": TEXT,
        "grade_weight": INT,
        "pass_grade": GRADE,
        "calc_type": TEXT,
        "retake_calc_type": TEXT,
        **_AUDIT_ATTRIBUTES,
    },
    {"gradebook_id": "gradebooks"},
    rules=_max_length_rules("title", "group_type")
    | _allowed_value_rules(
        calc_type=CALCULATIONS, retake_calc_type=RETAKE_CALCULATIONS
    ),
)
ASSIGNMENTS = Entity(
    "assignments",
    {
        "title": TEXT,
        "resource_type": TEXT,
        "resource_id": LONG,
        "position": INT,
        "max_grade": GRADE,
        "grade_weight": GRADE,
        "open_date": TIMESTAMP_NTZ,
        "due_date": TIMESTAMP_NTZ,
        **_AUDIT_ATTRIBUTES,
    },
    {"grade_group_id": "grade_groups"},
    rules=_max_length_rules("title", "resource_type"),
)
SUBMISSIONS = Entity(
    "fat_assignments",
    {
        "status": TEXT,
        "grade": GRADE,
        "submitted_at": TIMESTAMP_NTZ,
        **_AUDIT_ATTRIBUTES,
    },
    {"assignment_id": "assignments", "user_id": "users"},
    rules=_allowed_value_rules(status=SUBMISSION_STATES),
)

# Listed in dependency order: parents before children.
HIERARCHY = (ENVIRONMENTS, COURSES, SPACES, SUBJECTS, LECTURES)
GRADING = (GRADEBOOKS, GRADE_GROUPS, ASSIGNMENTS, SUBMISSIONS)
ENTITIES = {
    entity.name: entity
    for entity in (
        *HIERARCHY,
        USERS,
        INTERACTION_TYPES,
        INTERACTIONS,
        FRIENDSHIPS,
        *GRADING,
    )
}
