"""Reading physical plans."""

import re


def explain_plan(rows, mode="formatted"):
    explain = rows.sparkSession._jvm.PythonSQLUtils.explainString
    return explain(rows._jdf.queryExecution(), mode)


def get_scan_columns(rows):
    """The columns that each scan in the plan reads."""
    read = re.findall(r"ReadSchema: struct<(.*)>", explain_plan(rows))
    return [set(re.findall(r"(\w+):", schema)) for schema in read]


def has_broadcast_join_before_shuffle(rows, table):
    """Whether a broadcast join follows the table's scan before any shuffle does."""
    after_scan = explain_plan(rows).partition(f"{table}.parquet")[2]
    return (
        re.search(r"\) (BroadcastHashJoin|Exchange)\n", after_scan)[1]
        == "BroadcastHashJoin"
    )


def get_shuffle_columns(rows):
    """The columns that each shuffle in the plan carries."""
    carried = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", explain_plan(rows))
    return [set(re.findall(r"(\w+)#", columns)) for columns in carried]
