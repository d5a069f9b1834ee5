"""Build run notification emails and report on the outbox queue."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratebook.functions.periods import format_time
from ratebook.functions.text import escape_html
from ratebook.operators.runs import deduplicate_audit_rows
from ratebook.targets import OTHER_RATES, SEGMENT_RATES, TARGETS

# The subject and accent colour for each email type, and the target names used in field labels.
SUCCESS_SUBJECT = "Actualización exitosa"
SUCCESS_COLOR = "2EB67D"
ERROR_SUBJECT = "Error de ejecución"
ERROR_COLOR = "E01E5A"
TARGET_DISPLAY_NAMES = {SEGMENT_RATES: "máximas", OTHER_RATES: "otras"}

# Emails truncate errors to this many characters. The error table keeps the full text.
MAX_DETAIL_LENGTH = 500

BODY_TEMPLATE = (
    '<html><body><h2 style="color:#%s">%s</h2><table>%s</table></body></html>'
)
FIELD_ROW_TEMPLATE = "<tr><th>%s</th><td>%s</td></tr>"


def _message_field(name: str, value: Column) -> Column:
    return F.struct(F.lit(name).alias("name"), value.cast("string").alias("value"))


def build_run_messages(
    runs: DataFrame, loads: DataFrame, errors: DataFrame
) -> DataFrame:
    """Build an email for each service run with an error or loaded rows. Errors take precedence."""
    loaded = F.col("loaded")
    totals = (
        deduplicate_audit_rows(loads)
        .groupBy("run_id")
        .agg(
            F.sum(loaded).alias("all_loaded"),
            F.max("periodo").alias("periodo"),
            *(
                F.sum(F.when(F.col("target_name") == t.name, loaded)).alias(t.name)
                for t in TARGETS
            ),
        )
    )
    error = F.array_join(F.array("error_type", "error_text"), ": ", null_replacement="")
    last_errors = errors.groupBy("run_id").agg(
        F.max_by(F.left(error, F.lit(MAX_DETAIL_LENGTH)), "seq").alias("error")
    )

    date = _message_field("Fecha", format_time(F.col("queued_at")))
    load_fields = []
    for target, display_name in TARGET_DISPLAY_NAMES.items():
        load_fields += [
            _message_field("Tabla", F.lit(target.name)),
            _message_field(
                f"Registros ({display_name})",
                F.format_number(F.zeroifnull(target.name), 0),
            ),
            _message_field(f"Periodo ({display_name})", F.zeroifnull("periodo")),
        ]

    def choose_by_outcome(on_error: Column | str, on_success: Column | str) -> Column:
        return F.when(F.isnotnull("error"), on_error).otherwise(on_success)

    def format_as_text(field: Column) -> Column:
        return F.concat_ws(": ", field["name"], field["value"])

    def format_as_html_row(field: Column) -> Column:
        return F.format_string(
            FIELD_ROW_TEMPLATE, field["name"], escape_html(field["value"])
        )

    html_rows = F.array_join(F.transform("facts", format_as_html_row), "")
    return (
        runs.filter(F.col("launcher") == "service")
        .join(totals, "run_id", "left")
        .join(last_errors, "run_id", "left")
        .filter(F.isnotnull("error") | (F.col("all_loaded") > 0))
        .withColumn("queued_at", F.coalesce("ended_at", "started_at"))
        .select(
            "run_id",
            "source_id",
            choose_by_outcome("error", "success").alias("kind"),
            "queued_at",
            choose_by_outcome(ERROR_SUBJECT, SUCCESS_SUBJECT).alias("subject"),
            choose_by_outcome(ERROR_COLOR, SUCCESS_COLOR).alias("color"),
            choose_by_outcome(
                F.array(date, _message_field("Detalle", F.col("error"))),
                F.array(*load_fields, date),
            ).alias("facts"),
        )
        .withColumn(
            "body", F.format_string(BODY_TEMPLATE, "color", "subject", html_rows)
        )
        .withColumn("facts", F.transform("facts", format_as_text))
    )


def address_messages(messages: DataFrame, sources: DataFrame) -> DataFrame:
    """Build unsent outbox rows, with their ``run_id``, for sources with notifications enabled."""
    return messages.join(sources.filter("notificar"), "source_id").select(
        "run_id",
        "nombre_persona",
        "usuario_persona",
        F.col("subject").alias("asunto_correo"),
        F.col("body").alias("cuerpo_correo"),
        F.lit(0).alias("enviado"),
        F.col("queued_at").alias("fecha_ingreso_en_cola"),
    )


def outbox_backlog(outbox: DataFrame) -> DataFrame:
    """Return each recipient's total and unsent message counts and oldest unsent enqueue time."""
    recipients = F.transform(
        F.split("usuario_persona", "&"), lambda user: F.lower(F.trim(user))
    )
    is_unsent = F.col("enviado") == 0
    return (
        outbox.withColumn(
            "recipient", F.explode(F.array_remove(F.array_distinct(recipients), ""))
        )
        .groupBy("recipient")
        .agg(
            F.count("*").alias("n_messages"),
            F.count_if(is_unsent).alias("n_waiting"),
            F.min(F.when(is_unsent, F.col("fecha_ingreso_en_cola"))).alias(
                "oldest_waiting"
            ),
        )
    )
