"""Declared schemas and fixed vocabularies of the incident data."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw victim report: one row per victim in a case file, in storage order.
RAW_FIELDS = [
    ("id_carpeta", T.LongType()),
    ("anio_inicio", T.DoubleType()),
    ("mes_inicio", T.StringType()),
    ("fecha_inicio", T.StringType()),
    ("delito_texto", T.StringType()),
    ("categoria_fuente", T.StringType()),
    ("sexo", T.StringType()),
    ("edad", T.DoubleType()),
    ("tipo_persona", T.StringType()),
    ("calidad_juridica", T.StringType()),
    ("competencia", T.StringType()),
    ("anio_hecho", T.DoubleType()),
    ("mes_hecho", T.StringType()),
    ("fecha_hecho", T.StringType()),
    ("hora_hecho", T.StringType()),
    ("hora_inicio", T.StringType()),
    ("alcaldia_hechos", T.StringType()),
    ("municipio_hechos", T.StringType()),
    ("colonia_datos", T.StringType()),
    ("fgj_colonia_registro", T.StringType()),
    ("latitud", T.DoubleType()),
    ("longitud", T.DoubleType()),
]
RAW_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in RAW_FIELDS])

# Columns removed before repeated rows are merged in the cleaning job.
CLEANING_DROP = (
    "id_carpeta", "anio_inicio", "mes_inicio", "fecha_inicio", "calidad_juridica",
    "hora_inicio", "fgj_colonia_registro", "municipio_hechos", "tipo_persona",
    "competencia", "hora_hecho",
)
# The lighter drop list of the map sampling job: it keeps the event time,
# the person type and the jurisdiction.
SAMPLING_DROP = (
    "id_carpeta", "anio_inicio", "mes_inicio", "fecha_inicio", "calidad_juridica",
    "hora_inicio", "fgj_colonia_registro", "municipio_hechos",
)

# Offence -> category lookup.
LOOKUP_SCHEMA = T.StructType([
    T.StructField("Delito", T.StringType(), True),
    T.StructField("new_cats", T.StringType(), True),
])

CLEAN_FIELDS = [
    ("Sex", T.StringType()),
    ("Age", T.DoubleType()),
    ("Year", T.LongType()),
    ("Month", T.StringType()),
    ("Date", T.StringType()),
    ("Latitude", T.DoubleType()),
    ("Longitude", T.DoubleType()),
    ("Category", T.StringType()),
    ("Neighborhood", T.StringType()),
]
CLEAN_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in CLEAN_FIELDS])
CLEAN_COLUMNS = [n for n, _ in CLEAN_FIELDS]

# The ten incident categories, in panel order, and the lookup's discard label.
CATEGORIES = (
    "burglary",
    "danger of well-being",
    "domestic violence",
    "fraud",
    "homicide",
    "property damage",
    "robbery with violence",
    "robbery without violence",
    "sexual crime",
    "threats",
)
IGNORE = "ignore"

# Spanish month names, January to December, as the source writes them.
SPANISH_MONTHS = (
    "Enero", "Febrero", "Marzo", "Abril", "Mayo", "Junio",
    "Julio", "Agosto", "Septiembre", "Octubre", "Noviembre", "Diciembre",
)

# Separator between borough and neighbourhood in the compound key.
KEY_SEPARATOR = " || "

# Date spellings accepted for the event date: ISO first, then day first.
DATE_FORMATS = ("yyyy-MM-dd", "dd/MM/yyyy")

# Map centre used when a selection matches no point (the city centre).
DEFAULT_CENTER = (19.4326, -99.1332)

# Map point table published for the map page.
POINT_FIELDS = [
    ("year_column", T.LongType()),
    ("month_column", T.LongType()),
    ("alcaldia_colonia", T.StringType()),
    ("Categoria", T.StringType()),
    ("latitud", T.DoubleType()),
    ("longitud", T.DoubleType()),
]
POINT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in POINT_FIELDS])
FACETS = ("year_column", "month_column", "alcaldia_colonia", "Categoria")
NUMERIC_FACETS = ("year_column", "month_column")
ALL = "ALL"

MODEL_SCHEMA = T.StructType([
    T.StructField("version", T.StringType(), True),
    T.StructField("saved_at", T.TimestampType(), True),
    T.StructField("tensor", T.StringType(), True),
    T.StructField("shape", T.ArrayType(T.IntegerType(), True), True),
    T.StructField("values", T.ArrayType(T.DoubleType(), True), True),
])


def category_column(name: str) -> str:
    """Column name of a category: spaces and hyphens become underscores."""
    return name.replace(" ", "_").replace("-", "_")


CATEGORY_COLUMNS = tuple(category_column(c) for c in CATEGORIES)
