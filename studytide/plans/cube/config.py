"""Job, parameter and label tables that let analysts configure the cube jobs without code changes."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, Row
from pyspark.sql import functions as F

from studytide.columns import GRAIN, LEVEL, LEVELS
from studytide.plans.activity.metrics import DEFAULT_END, DEFAULT_START
from studytide.plans.cube.inputs import SOURCES
from studytide.session import map_concurrently
from studytide.sources.frames import collect_small, create_local_df
from studytide.sources.schemas import BOOL, DATE, LONG, TEXT, build_schema
from studytide.sources.tables import Table, Workspace

JOBS_SCHEMA = build_schema(
    required=(LEVEL, GRAIN, "modelo_id", "tabela_fonte"),
    nivel_agregacao=TEXT,
    tipo_agregacao_data=TEXT,
    modelo_id=TEXT,
    tabela_fonte=TEXT,
    ativo=BOOL,
)
PARAMETERS_SCHEMA = build_schema(
    required=("parametro",),
    parametro=TEXT,
    valor_date=DATE,
    valor_string=TEXT,
    descricao=TEXT,
)
LABELS_SCHEMA = build_schema(
    required=("ranking", "label"), ranking=LONG, label=TEXT, descricao=TEXT
)

# Parameter names.
START = "data_inicio_processamento"
END = "data_fim_processamento"
CUBE_TABLE = "tabela_destino_classificacao"
MAPPING_TABLE = "tabela_mapeamento_labels"
TENANT_FILTER = "cliente"

# Cluster labels, ordered from most to least engaged.
DEFAULT_LABELS = (
    "engajamento excelente",
    "engajamento consistente",
    "desempenho crítico",
    "não interagem",
)

DEFAULT_PARAMETERS = {
    START: (DEFAULT_START, "First day of the activity to process."),
    END: (DEFAULT_END, "Last day of the activity to process."),
    CUBE_TABLE: ("cubo_engajamento", "Table that receives the classified rows."),
    MAPPING_TABLE: (
        "mapeamento_labels_engajamento",
        "Table that maps centres to labels.",
    ),
    TENANT_FILTER: (None, "Tenant to process; null means all together."),
}


class ConfigurationError(ValueError):
    """Raised when the configuration tables are incomplete or inconsistent."""


class Job(NamedTuple):
    """A model, its input source, and the cube level and grain it classifies."""

    level: str
    grain: str
    model_id: str
    source: str = "feed"

    @classmethod
    def of(cls, level: str, grain: str, source: str = "feed") -> "Job":
        return cls(level, grain, f"modelo_engajamento_{level}_{grain}", source)


def build_jobs(levels: Iterable[str], grains: Iterable[str]) -> tuple[Job, ...]:
    return tuple(Job.of(level, grain) for level, grain in product(levels, grains))


DEFAULT_JOBS = build_jobs(LEVELS, ("WEEK", "MONTH"))


@dataclass(frozen=True)
class Settings:
    """Snapshot of the configuration for a single run."""

    jobs: tuple[Job, ...]
    start: date
    end: date
    tenant: str | None
    cube_table: str
    mapping_table: str
    labels: Mapping[int, str]


def _to_value_columns(value: date | str | None) -> dict:
    is_date = isinstance(value, date)
    return {
        "valor_date": value if is_date else None,
        "valor_string": None if is_date else value,
    }


def _get_parameter(rows: Sequence[Row], name: str, column: str, optional: bool = False):
    values = [row[column] for row in rows if row.parametro == name]
    if len(values) != 1:
        raise ConfigurationError(
            f"parameter {name} is {'repeated' if values else 'missing'}"
        )
    if values[0] is None and not optional:
        raise ConfigurationError(f"parameter {name} has no {column}")
    return values[0]


def _collect_table(table: Table) -> list[Row]:
    return collect_small(table.read(), table.path)


def _require_unique(values: Sequence, description: str) -> None:
    if len(set(values)) < len(values):
        raise ConfigurationError(f"{description} must be unique")


class Configuration:
    """The job, parameter and label tables of a workspace. Every edit is persisted immediately."""

    def __init__(self, workspace: Workspace):
        self.spark = workspace.spark
        self.jobs = workspace.table("config/jobs", JOBS_SCHEMA)
        self.parameters = workspace.table("config/parameters", PARAMETERS_SCHEMA)
        self.labels = workspace.table("config/labels", LABELS_SCHEMA)

    def create(
        self,
        jobs: Sequence[Job] = DEFAULT_JOBS,
        labels: Sequence[str] = DEFAULT_LABELS,
        parameters: Mapping[str, date | str | None] | None = None,
    ) -> "Configuration":
        """Write all three tables; ``parameters`` overrides default values."""
        table_records = [
            (self.jobs, [dict(zip(JOBS_SCHEMA.names, (*job, True))) for job in jobs]),
            (
                self.labels,
                [
                    {"ranking": ranking, "label": label}
                    for ranking, label in enumerate(labels, 1)
                ],
            ),
            (
                self.parameters,
                [
                    {
                        "parametro": name,
                        **_to_value_columns((parameters or {}).get(name, default)),
                        "descricao": description,
                    }
                    for name, (default, description) in DEFAULT_PARAMETERS.items()
                ],
            ),
        ]
        map_concurrently(self.spark, lambda args: self._store(*args), table_records)
        return self

    def load(self) -> Settings:
        """Read and validate the configuration tables."""
        tables = self.jobs, self.parameters, self.labels
        job_rows, parameter_rows, label_rows = map_concurrently(
            self.spark, _collect_table, tables
        )
        jobs = tuple(
            sorted(Job(*row[: len(Job._fields)]) for row in job_rows if row.ativo)
        )
        _require_unique([job[:2] for job in jobs], "the level and grain of active jobs")
        _require_unique([job.model_id for job in jobs], "model ids")
        _require_unique([row.ranking for row in label_rows], "label rankings")
        for job in jobs:
            if job.source not in SOURCES or SOURCES[job.source].only_level not in (
                None,
                job.level,
            ):
                raise ConfigurationError(
                    f"there is no source {job.source!r} for level {job.level}"
                )
        return Settings(
            jobs=jobs,
            start=_get_parameter(parameter_rows, START, "valor_date"),
            end=_get_parameter(parameter_rows, END, "valor_date"),
            tenant=_get_parameter(
                parameter_rows, TENANT_FILTER, "valor_string", optional=True
            ),
            cube_table=_get_parameter(parameter_rows, CUBE_TABLE, "valor_string"),
            mapping_table=_get_parameter(parameter_rows, MAPPING_TABLE, "valor_string"),
            labels=dict(sorted((row.ranking, row.label) for row in label_rows)),
        )

    def switch_level(self, level: str, active: bool) -> None:
        """Enable or disable all jobs for a level."""
        self._update(self.jobs, F.col(LEVEL) == level, {"ativo": active})

    def change_grain(self, old_grain: str, new_grain: str) -> None:
        """Change the grain of matching jobs. They get new model ids, so the next refresh trains them."""
        model_id = F.replace("modelo_id", F.lit(old_grain), F.lit(new_grain))
        self._update(
            self.jobs,
            F.col(GRAIN) == old_grain,
            {GRAIN: new_grain, "modelo_id": model_id},
        )

    def change_source(self, level: str, source: str) -> None:
        """Change the input source of a level's jobs. They get new model ids, so the next refresh trains them."""
        model_id = F.concat(F.substring_index("modelo_id", "@", 1), F.lit(f"@{source}"))
        self._update(
            self.jobs,
            F.col(LEVEL) == level,
            {"tabela_fonte": source, "modelo_id": model_id},
        )

    def add_job(self, job: Job) -> None:
        self._insert(self.jobs, dict(zip(JOBS_SCHEMA.names, (*job, True))))

    def set_parameter(self, name: str, value: date | str | None) -> None:
        self._update(
            self.parameters, F.col("parametro") == name, _to_value_columns(value)
        )

    def set_range(self, start: date, end: date) -> None:
        """Update both dates atomically, so that no run reads a partially updated range."""
        name_col = F.col("parametro")
        new_date = F.when(name_col == START, start).otherwise(end)
        self._update(
            self.parameters, name_col.isin(START, END), {"valor_date": new_date}
        )

    def rename_label(self, ranking: int, label: str) -> None:
        self._update(self.labels, F.col("ranking") == ranking, {"label": label})

    def add_label(
        self, ranking: int, label: str, description: str | None = None
    ) -> None:
        """Add a label; the next training run fits one more cluster."""
        self._insert(
            self.labels, {"ranking": ranking, "label": label, "descricao": description}
        )

    def _store(self, table: Table, records: Sequence[Mapping]) -> None:
        table.replace(create_local_df(self.spark, records, table.schema).coalesce(1))

    def _insert(self, table: Table, record: Mapping) -> None:
        table.append(create_local_df(self.spark, [record], table.schema))

    @staticmethod
    def _update(table: Table, condition: Column, values: Mapping[str, object]) -> None:
        df = table.read()
        if df.filter(condition).isEmpty():
            raise ConfigurationError(f"the edit matches no row of {table.path}")
        updated_columns = {
            name: F.when(condition, value).otherwise(df[name])
            for name, value in values.items()
        }
        table.replace(df.withColumns(updated_columns))
