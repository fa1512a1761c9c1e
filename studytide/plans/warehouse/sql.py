"""DuckDB reference queries for the data quality checks and warehouse loads. Tests compare the Spark jobs to them."""

from studytide.columns import CONTEXT_IDS, NODE_TABLES
from studytide.plans.warehouse.ingest import REQUIRED_COLUMNS, TABLES_TO_DEDUPLICATE
from studytide.plans.warehouse.integrity import REFERENCES
from studytide.sources.schemas import REPLICA_SCHEMAS


def _tenant_column(table: str) -> str:
    return "client" if table == "cubo_comentarios" else "cliente"


def _ingest_counts_sql(table: str) -> str:
    is_valid = (
        " and ".join(
            f"{column} is not null" for column in REQUIRED_COLUMNS.get(table, ())
        )
        or "true"
    )
    return f"""
        select '{table}' as source_table, {_tenant_column(table)} as cliente, count(*) as rows_read,
            count(*) filter (not ({is_valid})) as rows_quarantined,
            count(*) filter ({is_valid}) - count({"distinct t" if table in TABLES_TO_DEDUPLICATE else "*"}) filter ({is_valid})
                as copies_dropped,
            count({"distinct t" if table in TABLES_TO_DEDUPLICATE else "*"}) filter ({is_valid}) as rows_loaded
        from {table} t group by 2
    """


REPLICA_INGEST = " union all ".join(map(_ingest_counts_sql, REPLICA_SCHEMAS))

REFERENCE_INTEGRITY_AUDIT = " union all ".join(
    f"""
    select '{table}.{column}' as reference, cliente, count(*) as total_rows,
        count(*) filter (value is null) as null_rows,
        count(*) filter (value is not null and not is_own) as dangling_rows,
        count(*) filter (is_known and not is_own) as other_tenant_rows
    from (
        select t.{_tenant_column(table)} as cliente, t.{column} as value,
            exists (from {target} other where other.id = t.{column} and other.cliente = t.{_tenant_column(table)}) as is_own,
            exists (from {target} other where other.id = t.{column}) as is_known
        from {table} t
    ) group by cliente
    """
    for table, foreign_keys in REFERENCES.items()
    for column, target in foreign_keys.items()
)


def _load_outcomes_sql(depth: int) -> str:
    parent_id = f"t.{CONTEXT_IDS[depth - 1]}" if depth else "null::bigint"
    loaded_parent_sql = f"""
        from {NODE_TABLES[depth - 1]}_out p
        where p.cliente = t.cliente and p.id_origem = {parent_id} and p.outcome = 'loaded'
    """
    return f"""
        {NODE_TABLES[depth]}_out as (
            select '{NODE_TABLES[depth]}' as source_table, cliente, id as id_origem, case
                when name is null or length(name) > 100 then 'bad_name'
                {f"when {parent_id} is not null and not exists ({loaded_parent_sql}) then 'bad_parent'" if depth else ""}
                else 'loaded' end as outcome, {parent_id} as parent_origem
            from {NODE_TABLES[depth]} t
        )
    """


# Surrogate key values are unspecified, so these queries omit them and identify each parent by its source ID.
HIERARCHY_OUTCOMES = f"""
    with {", ".join(map(_load_outcomes_sql, range(len(NODE_TABLES))))}
    {" union all ".join(f"from {table}_out" for table in NODE_TABLES)}
"""

INTERACTION_STATES = """
    select distinct s.cliente, s.id as id_origem, s.type as interaction_type,
        s.statusable_type as struct_interaction_type,
        s.statusable_id as struct_interaction_id,
        case when s.in_response_to_id is null then 'none' when parent.id is null then 'missing'
            else 'found' end as parent_state,
        case when s.user_id is null then 'none' when author.id is null then 'missing' else 'found' end as author_state,
        parent.id as parent_origem, author.id as author_origem
    from statuses s
    left join statuses parent on parent.cliente = s.cliente and parent.id = s.in_response_to_id
    left join users author on author.cliente = s.cliente and author.id = s.user_id
"""

USER_ATTRIBUTES = """
    select cliente, id as id_origem, nullif(left(words[1], 100), '') as first_name,
        nullif(left(trim(array_to_string(words[2:], ' '), ' '), 100), '') as last_name,
        coalesce(login_count, 0) as login_count, coalesce(removed, false) as removed
    from (select *, string_split(trim(name, ' '), ' ') as words from users)
"""
