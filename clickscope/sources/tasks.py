"""Stored analysis tasks and the decoding of their JSON parameters.

``task_param`` is a JSON object whose values are arrays of strings, written
with single or double quotes.  Only element 0 of each array is read; a
multi-select is one comma-joined element.  Decoding runs as a projection over
the tasks table, so every task is decoded by the same expressions whether one
task or all of them are used.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope import schemas
from clickscope.functions.parsing import day_sql
from clickscope.functions.sqltext import ident, literal, quote

# Parameter keys of a task, as stored in its JSON text.
PARAM_KEYS = (
    "startDate",
    "endDate",
    "startAge",
    "endAge",
    "professionals",
    "cities",
    "sex",
    "keywords",
    "categoryIds",
    "targetPageFlow",
)

# A JSON array whose elements are all strings, as Spark re-serialises it.
_STRING_ARRAY = r'^\[\s*("([^"\\]|\\.)*"\s*(,\s*"([^"\\]|\\.)*"\s*)*)?\]$'


@dataclass(frozen=True)
class TaskParams:
    """Decoded parameters of one task; None where a key is absent."""

    task_id: int
    start_date: dt.date | None = None
    end_date: dt.date | None = None
    start_age: int | None = None
    end_age: int | None = None
    professionals: tuple[str, ...] | None = None
    cities: tuple[str, ...] | None = None
    sex: str | None = None
    keywords: tuple[str, ...] | None = None
    category_ids: tuple[int, ...] | None = None
    target_page_flow: tuple[int, ...] | None = None

    @classmethod
    def from_row(cls, row) -> "TaskParams":
        d = row.asDict()
        kw = {}
        for name in schemas.TASK_PARAM_COLUMNS:
            v = d.get(name)
            kw[name] = tuple(v) if isinstance(v, list) else v
        return cls(**kw)

    def sql_params(self) -> dict[str, str]:
        """The parameters as typed SQL literals, for cohort expressions."""
        out = {}
        for field in schemas.TASK_PARAMS.fields:
            v = getattr(self, field.name)
            out[field.name] = literal(list(v) if isinstance(v, tuple) else v, field.dataType.simpleString())
        return out


def _text_list(elem: str) -> str:
    return f"filter(split({elem}, ','), x -> x <> '')"


def _int_list(elem: str) -> tuple[str, str]:
    ints = f"transform(filter(split({elem}, ','), x -> trim(x) <> ''), x -> try_cast(x AS BIGINT))"
    ok = f"({elem} IS NULL OR forall({ints}, x -> x IS NOT NULL))"
    return ints, ok


def _decode(tasks: DataFrame) -> DataFrame:
    """``tasks`` plus the typed parameters, ``valid`` and the raw value map.

    Decoding is staged in successive projections (raw map, first elements,
    typed values, validity) so that each parsed value is computed once.
    Values are first kept as JSON text so that their shape can be checked:
    each must be an array of strings.
    """
    staged = tasks.selectExpr(
        "*", "from_json(task_param, 'map<string,string>', map('allowSingleQuotes', 'true')) AS _values"
    )
    firsts = []
    for k in PARAM_KEYS:
        raw = f"_values[{quote(k)}]"
        firsts.append(f"nullif(get(from_json({raw}, 'array<string>'), 0), '') AS _e_{k}")
        firsts.append(f"({raw} IS NULL OR {raw} RLIKE {quote(_STRING_ARRAY)}) AS _s_{k}")
    staged = staged.selectExpr("*", *firsts)
    category_ids, cats_ok = _int_list("_e_categoryIds")
    flow, flow_ok = _int_list("_e_targetPageFlow")
    typed = {
        "start_date": day_sql("_e_startDate"),
        "end_date": day_sql("_e_endDate"),
        "start_age": "try_cast(_e_startAge AS INT)",
        "end_age": "try_cast(_e_endAge AS INT)",
        "professionals": _text_list("_e_professionals"),
        "cities": _text_list("_e_cities"),
        "sex": "_e_sex",
        "keywords": _text_list("_e_keywords"),
        "category_ids": category_ids,
        "target_page_flow": flow,
    }
    staged = staged.selectExpr(
        "*", *[f"{v} AS _t_{k}" for k, v in typed.items()], f"{cats_ok} AS _ok_c", f"{flow_ok} AS _ok_f"
    )
    checks = ["_values IS NOT NULL", "_ok_c", "_ok_f"] + [f"_s_{k}" for k in PARAM_KEYS]
    for name, key in (("start_date", "startDate"), ("end_date", "endDate"), ("start_age", "startAge"), ("end_age", "endAge")):
        checks.append(f"(_e_{key} IS NULL OR _t_{name} IS NOT NULL)")
    staged = staged.selectExpr("*", f"coalesce({' AND '.join(checks)}, FALSE) AS valid")
    out = [
        f"CAST(CASE WHEN valid THEN _t_{f.name} END AS {f.dataType.simpleString()}) AS {f.name}"
        for f in schemas.TASK_PARAMS.fields[1:]
    ]
    keep = [c for c in staged.columns if not c.startswith(("_e_", "_s_", "_t_", "_ok_"))]
    return staged.selectExpr(*[ident(c) for c in keep], *out)


def decode_task_params(tasks: DataFrame) -> DataFrame:
    """Every task with its parameters as typed columns plus ``valid``.

    A task whose text is NULL, not a JSON object, or holds a value that
    cannot be decoded gets NULL parameters and ``valid`` false.  ``{}`` is
    valid with every parameter NULL.  A task id stored twice gives two rows.
    """
    return _decode(tasks).select(*schemas.TASK_PARAM_COLUMNS, "valid")


def task_lookup(tasks: DataFrame, task_id: int) -> DataFrame:
    """The stored row of task ``task_id``, all eight columns as text.

    Raises ``LookupError`` naming the id when no row has it, rather than
    returning an empty or default task.  The id filter is pushed to the
    source (Parquet row groups or a JDBC ``WHERE``), so only that row is read.
    """
    rows = tasks.where(f"task_id = {int(task_id)}").limit(2).collect()
    if not rows:
        raise LookupError(f"unknown task id {task_id}")
    spark = SparkSession.getActiveSession() or tasks.sparkSession
    return spark.createDataFrame(rows[:1], schemas.TASKS)


def read_tasks_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None) -> DataFrame:
    """The task table held in a relational database."""
    tasks = spark.read.jdbc(url, table, properties=properties or {})
    return tasks.select(*[F.col(f.name).cast(f.dataType) for f in schemas.TASKS.fields])


def task_lookup_jdbc(
    spark: SparkSession, url: str, table: str, task_id: int, properties: dict | None = None
) -> DataFrame:
    """:func:`task_lookup` over a task table held in a relational database."""
    return task_lookup(read_tasks_jdbc(spark, url, table, properties), task_id)


def resolve_task(tasks: DataFrame, task_id: int) -> tuple[TaskParams, DataFrame]:
    """Decoded parameters of one task, as a value and as a one-row frame.

    An unknown id or unusable parameters raise an error: a job must never
    silently run with a default or empty task.
    """
    decoded = decode_task_params(tasks.where(f"task_id = {int(task_id)}"))
    rows = decoded.limit(2).collect()
    if not rows:
        raise LookupError(f"unknown task id {task_id}")
    row = rows[0]
    if not row["valid"]:
        raise ValueError(f"task {task_id} has unparsable parameters")
    params = TaskParams.from_row(row)
    spark = tasks.sparkSession
    frame = spark.createDataFrame([tuple(row[c] for c in schemas.TASK_PARAM_COLUMNS)], schemas.TASK_PARAMS)
    return params, frame


def runnable_task(tasks: DataFrame, wanted: int, with_flow: bool = False) -> int:
    """``wanted`` if a report can run that task, else the next task by id that it can (from the lowest id after the last).

    A report needs readable parameters with a start date, a page report also a
    target page flow (``with_flow``).  For reports that show any one task; a job
    that is given a task uses :func:`resolve_task`, which never takes another.
    """
    usable = decode_task_params(tasks).where("valid AND start_date IS NOT NULL")
    if with_flow:
        usable = usable.where("target_page_flow IS NOT NULL")
    found = usable.selectExpr(f"coalesce(min(task_id) FILTER (WHERE task_id >= {int(wanted)}), min(task_id))").first()[0]
    if found is None:
        raise LookupError(f"neither task {wanted} nor any other can be run")
    return found


# Problems a task's parameters can have, in report order.
PROBLEMS = (
    "unparsable",
    "no_start_date",
    "one_age_bound",
    "ages_reversed",
    "dates_reversed",
    "extra_elements",
    "no_flow",
)


def task_param_validation(tasks: DataFrame) -> DataFrame:
    """One row per (task_id, problem) for tasks whose parameters would make a
    job fail or silently ignore a filter.  Keys match case-sensitively, so a
    misspelt key is absent.  An unparsable task gets only that problem."""
    extra = "exists(map_values(_values), v -> coalesce(size(from_json(v, 'array<string>')) > 1, FALSE))"
    checks = {
        "no_start_date": "start_date IS NULL",
        "one_age_bound": "(start_age IS NULL) <> (end_age IS NULL)",
        "ages_reversed": "coalesce(start_age > end_age, FALSE)",
        "dates_reversed": "coalesce(start_date > end_date, FALSE)",
        "extra_elements": f"coalesce({extra}, FALSE)",
        "no_flow": "coalesce(task_type = 'page', FALSE) AND target_page_flow IS NULL",
    }
    flagged = ["CASE WHEN NOT valid THEN 'unparsable' END"] + [
        f"CASE WHEN valid AND {cond} THEN '{name}' END" for name, cond in checks.items()
    ]
    return _decode(tasks).selectExpr("task_id", f"explode(array_compact(array({', '.join(flagged)}))) AS problem")
