"""Schemas and readers for the input tables."""

from pyspark.sql import DataFrame, SparkSession

from ratebook.sources.parquet_table import ParquetTable

SCHEMAS = {
    "rate_sources": """
        source_id bigint, url string, periodo_base int, notificar boolean, nombre_persona string,
        usuario_persona string""",
    "fetch_responses": """
        poll_id bigint, attempt int, source_id bigint, url string, requested_at timestamp_ntz,
        user_agent string, http_status int, content_type string, payload binary,
        error_text string, elapsed_ms int""",
    "bulletin_pages": """
        page_id bigint, source_id bigint, url string, fetched_at timestamp_ntz, html string""",
    "stored_segment_rates": """
        source_id bigint, page_id bigint, segmento_credito string, tasa_efectiva_maxima double,
        tasa_referencial double, periodo int, fecha_carga timestamp_ntz""",
    "stored_other_rates": """
        source_id bigint, page_id bigint, nombre_tasa string, tasa_porcentual double,
        categoria string, periodo int, fecha_carga timestamp_ntz""",
    "scrape_runs": """
        run_id bigint, source_id bigint, launcher string, started_at timestamp_ntz,
        ended_at timestamp_ntz""",
    "run_loads": """
        run_id bigint, seq int, page_id bigint, target_name string, periodo int, processed bigint,
        loaded bigint""",
    "run_errors": "run_id bigint, seq int, error_type string, error_text string",
    "run_log_lines": "run_id bigint, line_no bigint, line_text string",
    "mail_outbox": """
        nombre_persona string, usuario_persona string, asunto_correo string, cuerpo_correo string,
        enviado int, fecha_ingreso_en_cola timestamp_ntz""",
    "staged_loans": """
        loan_id bigint, source_id bigint, ruc_entidad bigint, cedula_titular string,
        pasaporte string, estructura int, segmento string, fecha_concesion date,
        fecha_carga string, revisado_en timestamp_ntz, cuotas int, dias_mora int, oficina bigint,
        saldo_centavos bigint, monto double, tasa_pactada double, comision decimal(12,4),
        glosa string, nota_interna string, vigente boolean, garantias array<string>""",
    "foreign_responses": """
        poll_id bigint, attempt int, url string, requested_at timestamp_ntz, content_type string,
        payload binary""",
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory.

    ``data_dir`` may also be a warehouse, so that analysis queries can read the load jobs' output.
    """
    if not _has_file(spark, data_dir, name):
        warehouse_table = _open_warehouse_table(spark, data_dir, name)
        if warehouse_table.exists():
            return warehouse_table.read()
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Check ``data_dir`` for a table. Lookup failures raise instead of returning False."""
    return (
        _has_file(spark, data_dir, name)
        or _open_warehouse_table(spark, data_dir, name).exists()
    )


def _has_file(spark: SparkSession, data_dir: str, name: str) -> bool:
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{data_dir}/{name}.parquet")
    return path.getFileSystem(
        spark._jsparkSession.sessionState().newHadoopConf()
    ).exists(path)


def _open_warehouse_table(
    spark: SparkSession, directory: str, name: str
) -> ParquetTable:
    """Open a warehouse table. Rate tables omit ``stored_`` and are partitioned by month."""
    partition = "periodo" if name.startswith("stored_") else "0"
    return ParquetTable(
        spark, f"{directory}/{name.removeprefix('stored_')}", SCHEMAS[name], partition
    )


def stream_table(
    spark: SparkSession, directory: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the named table's Parquet files as they land in a directory tree, oldest first."""
    reader = spark.readStream.schema(SCHEMAS[name]).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(directory)
