"""Generate a small synthetic dataset of edge cases and write it as a directory of source tables.

IDs overlap between tenants and include -1 and 0. The data covers null and dangling foreign keys, duplicate
rows, tied timestamps, timestamps on period boundaries, null and negative counters, non-finite rates, and
long chains and cycles in both subjects and replies. All names and texts are synthetic.
"""

import math
import random
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from studytide.columns import CONTEXT_IDS, COUNTERS, LEVELS
from studytide.functions.periods import period_bounds
from studytide.sources.schemas import SOURCE_SCHEMAS

TENANTS = ("norte", "Sul", "")
NAMES = (
    "Ana Lima",
    "ana lima",
    " Zé  da Silva ",
    "Ésio",
    "Ésio",
    "\U0001f600 x",
    "Ａ",
    "Bo",
    "Bo",
    "",
    " ",
    None,
)
LONG_NAME = "N" * 101 + " " + "m" * 120
BOUNDARY_DATES = [
    date(*day)
    for day in [
        (2019, 12, 31),
        (2020, 1, 1),
        (2020, 2, 19),
        (2020, 2, 20),
        (2020, 2, 29),
        (2020, 6, 30),
        (2020, 7, 1),
    ]
    + [
        (2021, 1, 1),
        (2021, 5, 15),
        (2021, 5, 16),
        (2021, 11, 10),
        (2021, 11, 11),
        (2021, 12, 31),
        (2022, 1, 1),
    ]
]
CATEGORIES = ("silent", "diligent", "talkative", "thriving")
SUBJECT_CYCLES = {-1: None, 12: 13, 13: 12, 14: 14, 15: 13}
SIGN_UP_TIMESTAMPS = (
    None,
    datetime(2017, 12, 31, 23, 59),
    datetime(2016, 5, 1),
    datetime(2018, 1, 1),
)


def write_tables(output_dir: Path, tables: Mapping[str, Sequence[Mapping]]) -> str:
    """Write every source table as Parquet. Omitted tables are empty and omitted columns are null."""
    for name, schema in SOURCE_SCHEMAS.items():
        arrow_table = pa.Table.from_pylist(
            list(tables.get(name, ())), to_arrow_schema(schema)
        )
        pq.write_table(arrow_table, output_dir / f"{name}.parquet")
    return str(output_dir)


class _EdgeCaseDataGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.tables = {name: [] for name in SOURCE_SCHEMAS}

    def maybe(self, value, null_probability: float = 0.04):
        return None if self.random.random() < null_probability else value

    def reference(self, ids: Sequence[int]) -> int | None:
        return self.maybe(
            self.random.choice(ids)
            if self.random.random() < 0.94
            else self.random.randrange(60)
        )

    def day(self) -> date:
        if self.random.random() < 0.3:
            return self.random.choice(BOUNDARY_DATES)
        return date(2019, 10, 1) + timedelta(self.random.randrange(900))

    def instant(self) -> datetime:
        seconds = self.random.choice([0, 86_399.999999, self.random.uniform(0, 86_399)])
        return datetime.combine(self.day(), datetime.min.time()) + timedelta(
            seconds=seconds
        )

    def count(self, mean: float) -> int:
        return int(self.random.expovariate(1 / mean)) - (self.random.random() < 0.02)

    def add(self, table: str, repeat: float = 0.0, **row) -> dict:
        self.tables[table] += [row] * (2 if self.random.random() < repeat else 1)
        return row

    def nodes(
        self, table: str, tenant: str, count: int, **column_factories
    ) -> dict[int, dict]:
        rows_by_id = {}
        for key in range(-1, count - 1):
            name = self.random.choice([*NAMES, *NAMES[:4] * 4, LONG_NAME])
            values = {
                column: factory(key) for column, factory in column_factories.items()
            }
            rows_by_id[key] = self.add(
                table, **{"cliente": tenant, "id": key, "name": name} | values
            )
        return rows_by_id

    def tenant(self, tenant: str, scale: int) -> None:
        choice = self.random.choice
        foreign_key = self.reference
        environments = self.nodes(
            "environments",
            tenant,
            4,
            name=lambda key: ["UFA", "UFA", "uf b", "UF_"][key + 1],
        )
        courses = self.nodes(
            "courses",
            tenant,
            scale + 2,
            environment_id=lambda _: foreign_key([-1, -1, 0, 1]),
        )
        spaces = self.nodes(
            "spaces",
            tenant,
            2 * scale + 1,
            course_id=lambda _: foreign_key(list(courses)[:-1]),
        )
        subjects = self.nodes(
            "subjects",
            tenant,
            5 * scale,
            space_id=lambda _: foreign_key(list(spaces)[:-1]),
            parent_id=lambda key: SUBJECT_CYCLES.get(
                key, key - 1 if key < 12 else foreign_key([0, 3])
            ),
        )
        lectures = self.nodes(
            "lectures",
            tenant,
            12 * scale,
            subject_id=lambda _: foreign_key(list(subjects)[:-2]),
            lectureable_type=lambda _: choice(
                ["Exercise"] * 3 + ["Page", "exercise", None]
            ),
            lectureable_id=lambda _: self.maybe(
                self.random.randrange(-1, 4 * scale), 0.15
            ),
        )
        users = self.nodes(
            "users",
            tenant,
            3 * scale + 2,
            created_at=lambda _: choice(SIGN_UP_TIMESTAMPS),
            removed=lambda _: choice([None, False, True]),
            login_count=lambda _: choice([None, 0, 7]),
        )
        for _ in range(10 * scale):
            user_id = foreign_key(list(users))
            space_id = foreign_key(list(spaces))
            self.add(
                "user_space_associations",
                0.2,
                cliente=tenant,
                user_id=user_id,
                space_id=space_id,
            )
            role = choice(
                ["member"] * 4
                + ["teacher", "tutor", "environment_admin", "Teacher", "tutor ", None]
            )
            self.add(
                "user_environment_associations",
                0.1,
                cliente=tenant,
                user_id=foreign_key(list(users)[1:]),
                environment_id=foreign_key([-1, *environments]),
                role=role,
            )
        levels = [lectures, subjects, spaces, courses]
        for _ in range(150 * scale):
            start_level = choice([0] * 6 + [1, 1, 2, 3])
            context = {
                CONTEXT_IDS[4 - start_level]: foreign_key(list(levels[start_level]))
            }
            for level in range(start_level, 4):
                node = levels[level].get(context[CONTEXT_IDS[4 - level]], {})
                context[CONTEXT_IDS[3 - level]] = self.maybe(
                    node.get(CONTEXT_IDS[3 - level]), 0.01
                )
            counters = {
                name: choice([0, 0, 0, 0, 1, 1, 2, 40, -1, None]) for name in COUNTERS
            }
            self.add(
                "cubo_comentarios",
                0.05,
                client=tenant,
                user_id=foreign_key(list(users)),
                interaction_date=self.maybe(self.day()),
                synced_at=self.instant(),
                **context,
                **counters,
            )
        for key in range(60 * scale):
            self.add(
                "results",
                0.1,
                cliente=tenant,
                id=key,
                user_id=foreign_key(list(users)),
                exercise_id=foreign_key(range(-1, 4 * scale)),
                created_at=self.maybe(self.instant()),
                synced_at=self.instant(),
            )
        for key in range(100 * scale):
            statusable_type = choice(
                ["Space", "Lecture", "Lecture", "User", "space", None]
            )
            parent_id = {0: None, 40: 41, 41: 42, 42: 40, 43: 43, 44: 41}.get(
                key, key - 1
            )
            self.add(
                "statuses",
                0.1,
                cliente=tenant,
                id=key,
                in_response_to_id=(
                    parent_id
                    if key < 45
                    else choice([None, None, 50, self.random.randrange(105 * scale)])
                ),
                type=choice(["Activity", "Help", "Answer"] * 3 + ["help", None]),
                statusable_type=statusable_type,
                statusable_id=foreign_key(
                    list(
                        {"Lecture": lectures, "User": users}.get(
                            statusable_type, spaces
                        )
                    )
                ),
                user_id=foreign_key(list(users)),
                text=choice(["", None, "made-up post"]),
                created_at=self.maybe(self.instant()),
                synced_at=self.instant(),
            )

    def history_row(
        self, level: str, grain: str, category: str | None, **overrides
    ) -> None:
        choice = self.random.choice
        is_social = category in ("talkative", "thriving")
        is_academic = category in ("diligent", "thriving")
        start, end = period_bounds(
            date(2017, 10, 1) + timedelta(self.random.randrange(450)), grain
        )
        assigned = choice([0, 2, 4, 4, 8])
        submitted = self.random.randint(
            assigned // 2 * is_academic, assigned // (1 if is_academic else 3)
        )
        rate = (
            submitted / assigned
            if assigned
            else choice([None, None, None, math.nan, math.inf, -math.inf])
        )
        depth = LEVELS.index(level) if level in LEVELS else 0
        row = {
            "cliente": choice(TENANTS[:2]),
            "user_id": choice([-1, 0, 70]),
            **{
                name: self.maybe(choice([0, 0, 0, 1]))
                for name in CONTEXT_IDS[: depth + 1]
            },
            "environment_id": 0,
            "nivel_agregacao": level,
            "tipo_agregacao_data": grain,
            "data_inicio": start,
            "data_fim": end,
            **{name: self.count(4 if is_social else 0.4) for name in COUNTERS},
            "assigned_exercises": assigned,
            "submitted_exercises": submitted,
            "performance_rate": rate,
            "categoria_engajamento": category,
            "data_classificacao": period_bounds(end, "QUARTER")[1] + timedelta(5),
        }
        history = self.tables["engagement_history"]
        for _ in range(2 if self.random.random() < 0.1 and not overrides else 1):
            history.append(
                {**row, **overrides, "row_id": (len(history) * 7919) % 10_007 - 20}
            )

    def history(self) -> None:
        choice = self.random.choice
        for _ in range(800):
            category = choice([*CATEGORIES, "silent", "silent", "silent", "diligent"])
            self.history_row(
                choice(LEVELS[1:4]),
                choice(["WEEK", "MONTH", "MONTH", "QUARTER"]),
                self.maybe(category),
            )
        # Three edge-case levels: constant features with null rates, a single row, and more categories than labels.
        constant_features = {
            **dict.fromkeys(COUNTERS, 3),
            "assigned_exercises": 0,
            "submitted_exercises": 0,
        }
        for category in ("silent", "silent", "diligent", None):
            self.history_row(
                "ENV", "MONTH", category, performance_rate=None, **constant_features
            )
        self.history_row("odd/level", "WEEK", "Silent", performance_rate=-0.5)
        for category in (*CATEGORIES, "", "silent ", "silent "):
            self.history_row("LEC", "MONTH", category)


def generate_edge_case_tables(seed: int = 5) -> dict[str, list[dict]]:
    generator = _EdgeCaseDataGenerator(seed)
    for tenant, scale in zip(TENANTS, (4, 2, 1)):
        generator.tenant(tenant, scale)
    generator.history()
    for rows in generator.tables.values():
        generator.random.shuffle(rows)
    return generator.tables
