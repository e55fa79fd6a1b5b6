"""Reading tables by name from a folder, with inferred or declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan ``<root>/<name>.parquet``; filters and projections reach the scan."""
    return spark.read.parquet(table_path(root, name))


_TYPES = {"BIGINT": T.LongType(), "INT": T.IntegerType(), "DOUBLE": T.DoubleType(), "STRING": T.StringType()}


def _schema(spec: str) -> T.StructType:
    """Schema from ``"name TYPE, ..."`` with the four flat types the credit tables use."""
    fields = []
    for item in spec.split(","):
        name, kind = item.split()
        fields.append(T.StructField(name, _TYPES[kind], True))
    return T.StructType(fields)


# Declared schemas of the eight raw credit tables, column names and types as documented.
CREDIT_SCHEMAS: dict[str, T.StructType] = {
    "application_train": _schema(
        "sk_id_curr BIGINT, target INT, name_contract_type STRING, code_gender STRING, flag_own_car STRING, "
        "flag_own_realty STRING, cnt_children INT, amt_income_total DOUBLE, amt_credit DOUBLE, amt_annuity DOUBLE, "
        "amt_goods_price DOUBLE, name_type_suite STRING, name_income_type STRING, name_education_type STRING, "
        "name_family_status STRING, organization_type STRING, occupation_type STRING, days_birth INT, "
        "days_employed INT, days_registration DOUBLE, days_id_publish INT, own_car_age DOUBLE, "
        "region_rating_client INT, weekday_appr_process_start STRING, hour_appr_process_start INT, "
        "ext_source_1 DOUBLE, ext_source_2 DOUBLE, ext_source_3 DOUBLE, flag_document_3 INT, flag_document_6 INT, "
        "flag_document_12 INT, days_last_phone_change DOUBLE, amt_req_credit_bureau_year DOUBLE, "
        "emergencystate_mode STRING"
    ),
    "application_test": _schema(
        "sk_id_curr BIGINT, name_contract_type STRING, code_gender STRING, flag_own_car STRING, "
        "flag_own_realty STRING, cnt_children INT, amt_income_total DOUBLE, amt_credit DOUBLE, amt_annuity DOUBLE, "
        "amt_goods_price DOUBLE, name_type_suite STRING, name_income_type STRING, name_education_type STRING, "
        "name_family_status STRING, organization_type STRING, occupation_type STRING, days_birth INT, "
        "days_employed INT, days_registration DOUBLE, days_id_publish INT, own_car_age DOUBLE, "
        "region_rating_client INT, weekday_appr_process_start STRING, hour_appr_process_start INT, "
        "ext_source_1 DOUBLE, ext_source_2 DOUBLE, ext_source_3 DOUBLE, flag_document_3 INT, flag_document_6 INT, "
        "flag_document_12 INT, days_last_phone_change DOUBLE, amt_req_credit_bureau_year DOUBLE, "
        "emergencystate_mode STRING"
    ),
    "bureau": _schema(
        "sk_id_curr BIGINT, sk_id_bureau BIGINT, credit_active STRING, credit_currency STRING, days_credit INT, "
        "credit_day_overdue INT, days_credit_enddate DOUBLE, days_enddate_fact DOUBLE, "
        "amt_credit_max_overdue DOUBLE, cnt_credit_prolong INT, amt_credit_sum DOUBLE, amt_credit_sum_debt DOUBLE, "
        "amt_credit_sum_overdue DOUBLE, credit_type STRING, days_credit_update INT, amt_annuity DOUBLE"
    ),
    "bureau_balance": _schema("sk_id_bureau BIGINT, months_balance INT, status STRING"),
    "previous_application": _schema(
        "sk_id_prev BIGINT, sk_id_curr BIGINT, name_contract_type STRING, amt_annuity DOUBLE, "
        "amt_application DOUBLE, amt_credit DOUBLE, amt_down_payment DOUBLE, amt_goods_price DOUBLE, "
        "name_contract_status STRING, days_decision INT, name_payment_type STRING, code_reject_reason STRING, "
        "name_client_type STRING, channel_type STRING, cnt_payment DOUBLE, days_first_due DOUBLE, "
        "days_termination DOUBLE, nflag_insured_on_approval DOUBLE"
    ),
    "pos_cash_balance": _schema(
        "sk_id_prev BIGINT, sk_id_curr BIGINT, months_balance INT, cnt_instalment DOUBLE, "
        "cnt_instalment_future DOUBLE, name_contract_status STRING, sk_dpd INT, sk_dpd_def INT"
    ),
    "credit_card_balance": _schema(
        "sk_id_prev BIGINT, sk_id_curr BIGINT, months_balance INT, amt_balance DOUBLE, "
        "amt_credit_limit_actual INT, amt_drawings_atm_current DOUBLE, amt_drawings_current DOUBLE, "
        "amt_inst_min_regularity DOUBLE, amt_payment_current DOUBLE, amt_total_receivable DOUBLE, "
        "cnt_drawings_current INT, cnt_drawings_atm_current DOUBLE, name_contract_status STRING, sk_dpd INT"
    ),
    "installments_payments": _schema(
        "sk_id_prev BIGINT, sk_id_curr BIGINT, num_instalment_version DOUBLE, num_instalment_number INT, "
        "days_instalment DOUBLE, days_entry_payment DOUBLE, amt_instalment DOUBLE, amt_payment DOUBLE"
    ),
}

# Own key of each credit table, and (parent key column, parent tables) for orphan checks.
CREDIT_KEYS: dict[str, tuple[str, tuple[str, ...]]] = {
    "application_train": ("sk_id_curr", ()),
    "application_test": ("sk_id_curr", ()),
    "bureau": ("sk_id_bureau", ("application_train", "application_test")),
    "bureau_balance": ("sk_id_bureau", ("bureau",)),
    "previous_application": ("sk_id_prev", ("application_train", "application_test")),
    "pos_cash_balance": ("sk_id_prev", ("previous_application",)),
    "credit_card_balance": ("sk_id_prev", ("previous_application",)),
    "installments_payments": ("sk_id_prev", ("previous_application",)),
}

# Column of the child that points at its parent, per child table.
CREDIT_PARENT_COLUMN: dict[str, str] = {
    "bureau": "sk_id_curr",
    "bureau_balance": "sk_id_bureau",
    "previous_application": "sk_id_curr",
    "pos_cash_balance": "sk_id_prev",
    "credit_card_balance": "sk_id_prev",
    "installments_payments": "sk_id_prev",
}


def read_declared(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read ``path`` with a declared schema, never inferring types.

    Columns are matched by name. A declared column that the files lack is an error,
    as is a file column whose type cannot be read as the declared type; extra
    columns in the files are dropped by the projection.
    """
    found = spark.read.parquet(path)
    present = {f.name.lower(): f for f in found.schema.fields}
    missing = [f.name for f in schema.fields if f.name.lower() not in present]
    if missing:
        raise ValueError(f"{path}: columns missing from the declared schema's input: {missing}")
    for f in schema.fields:
        got = present[f.name.lower()].dataType
        if got != f.dataType and not _widens(got, f.dataType):
            raise ValueError(f"{path}: column {f.name} is {got.simpleString()}, declared {f.dataType.simpleString()}")
    return found.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def _widens(got: T.DataType, want: T.DataType) -> bool:
    order = [T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType]
    idx = {cls: i for i, cls in enumerate(order)}
    g, w = type(got), type(want)
    return g in idx and w in idx and idx[g] <= idx[w]
