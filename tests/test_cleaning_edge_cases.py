"""Hand-written rows, one per cleaning rule: the step order, look-alike
victims, the year boundary, the age mean's timing, repeated lookup keys,
unmapped offences and missing neighbourhoods."""

from __future__ import annotations

import pytest

from vigia.plans import cleaning, panel
from vigia.schemas import RAW_SCHEMA, category_column

# (id, municipio, tipo, delito, sexo, edad, fecha, colonia, lat, lon) with
# borough 'N' and constant bookkeeping columns.
ROWS = [
    (1, None, "FISICA", "a", "F", 20.0, "2019-01-05", "Z", 19.5, -99.5),
    (2, None, "FISICA", "a", "F", 20.0, "2019-01-05", "Z", 19.5, -99.5),
    (3, "X", "FISICA", "a", "F", 90.0, "2019-01-06", "Z", 19.5, -99.5),
    (4, None, "MORAL", "a", "F", 90.0, "2019-01-07", "Z", 19.5, -99.5),
    (5, None, "FISICA", "a", "F", 90.0, "2018-12-31", "Z", 19.5, -99.5),
    (6, None, "FISICA", "a", "M", 101.0, "2019-03-01", "Z", None, None),
    (7, None, "FISICA", "a", None, 60.0, "2019-03-02", "Z", 19.5, -99.5),
    (8, None, "FISICA", "b", "M", 100.0, "2019-03-03", "Á", 19.5, 19.5),
    (9, None, "FISICA", "c", "F", 31.0, "2019-03-04", "Z", 19.5, -99.5),
    (10, None, "FISICA", "d", "F", None, "2019-05-01", "Z", 19.5, -99.5),
    (11, None, "FISICA", "a", "M", 40.0, "2019-06-01", None, 19.5, -99.5),
    (12, None, "FISICA", "a", "M", 90.0, None, "Z", 19.5, -99.5),
]
MONTHS = ("Enero", "Febrero", "Marzo", "Abril", "Mayo", "Junio", "Julio", "Agosto", "Septiembre",
          "Octubre", "Noviembre", "Diciembre")


def _raw(spark):
    out = []
    for cid, muni, tipo, delito, sexo, edad, fecha, colonia, lat, lon in ROWS:
        year = float(fecha[:4]) if fecha else None
        month = MONTHS[int(fecha[5:7]) - 1] if fecha else None
        row = {
            "id_carpeta": cid, "anio_inicio": 2019.0, "mes_inicio": "Enero", "fecha_inicio": "2019-01-01",
            "delito_texto": delito, "categoria_fuente": "FUENTE", "sexo": sexo, "edad": edad,
            "tipo_persona": tipo, "calidad_juridica": "VICTIMA", "competencia": "FUERO COMUN",
            "anio_hecho": year, "mes_hecho": month, "fecha_hecho": fecha, "hora_hecho": "10:00:00",
            "hora_inicio": "11:00:00", "alcaldia_hechos": "N", "municipio_hechos": muni,
            "colonia_datos": colonia, "fgj_colonia_registro": colonia, "latitud": lat, "longitud": lon,
        }
        out.append(tuple(row[f.name] for f in RAW_SCHEMA.fields))
    return spark.createDataFrame(out, RAW_SCHEMA)


@pytest.fixture()
def lookup(spark):
    return spark.createDataFrame([("a", "fraud"), ("b", "threats"), ("b", "threats"), ("c", "ignore")],
                                 "Delito string, new_cats string")


def test_stage_counts(spark, lookup):
    got = {r["stage"]: (r["position"], r["rows"], r["columns"])
           for r in cleaning.stage_counts(_raw(spark), lookup).collect()}
    assert got == {
        "raw": (1, 12, 22), "in_city": (2, 11, 22), "persons": (3, 10, 22), "deduplicated": (4, 9, 11),
        "after_2018": (5, 7, 11), "sex_present": (6, 6, 11), "recoded": (7, 7, 12),
        "not_ignored": (8, 6, 12), "clean": (9, 6, 9),
    }


def test_clean_rows_and_imputed_age(spark, lookup):
    clean = cleaning.clean_incidents(_raw(spark), lookup).collect()
    assert len(clean) == 6
    dates = sorted(r["Date"] for r in clean)
    assert dates == ["2019-01-05", "2019-03-01", "2019-03-03", "2019-03-03", "2019-05-01", "2019-06-01"]
    by_date = {r["Date"]: r for r in clean}
    assert by_date["2019-03-01"]["Age"] == pytest.approx(50.2)
    assert (by_date["2019-03-01"]["Latitude"], by_date["2019-03-01"]["Longitude"]) == (0.0, 0.0)
    assert (by_date["2019-03-03"]["Latitude"], by_date["2019-03-03"]["Longitude"]) == (19.5, 0.0)
    assert by_date["2019-05-01"]["Category"] is None
    assert by_date["2019-06-01"]["Neighborhood"] is None
    assert by_date["2019-03-03"]["Neighborhood"] == "N || Á"
    assert by_date["2019-01-05"]["Year"] == 2019
    age = cleaning.imputed_age(_raw(spark)).collect()[0]
    assert age["imputed_age"] == pytest.approx(50.2)
    assert age["rows_filled"] == 2


def test_unmapped_offence(spark, lookup):
    got = [(r["Delito"], r["rows"]) for r in cleaning.unmapped_offences(_raw(spark), lookup).collect()]
    assert got == [("d", 1)]


def test_panel(spark, lookup):
    clean = cleaning.clean_incidents(_raw(spark), lookup)
    p, ids = panel.build_panel(panel.counted_rows(clean))
    fraud, threats = category_column("fraud"), category_column("threats")
    got = sorted((r["Neighborhood"], r["year_month"].isoformat(), r[fraud], r[threats], r["Neighborhood_ID"])
                 for r in p.collect())
    assert got == [
        ("N || Z", "2019-01-01", 1, 0, 1), ("N || Z", "2019-02-01", 0, 0, 1), ("N || Z", "2019-03-01", 1, 0, 1),
        ("N || Á", "2019-01-01", 0, 0, 2), ("N || Á", "2019-02-01", 0, 0, 2), ("N || Á", "2019-03-01", 0, 2, 2),
    ]
    others = [c for c in p.columns if c not in ("Neighborhood", "year_month", "Neighborhood_ID", fraud, threats)]
    assert len(others) == 8
    assert all(r[c] == 0 for r in p.collect() for c in others)


def test_missing_declared_column_fails(spark):
    from vigia.sources.io import conform

    df = _raw(spark).drop("competencia")
    with pytest.raises(ValueError, match="competencia"):
        conform(df, RAW_SCHEMA)


def test_nan_year_and_age_read_as_missing(spark, lookup):
    import math

    from pyspark.sql import functions as F

    from vigia.sources.io import conform

    nan = F.lit(float("nan"))
    raw = _raw(spark)
    raw = raw.withColumn("anio_hecho", F.when(F.col("id_carpeta") == 10, nan).otherwise(F.col("anio_hecho")))
    raw = raw.withColumn("edad", F.when(F.col("id_carpeta") == 8, nan).otherwise(F.col("edad")))
    raw = conform(raw, RAW_SCHEMA)
    clean = cleaning.clean_incidents(raw, lookup).collect()
    age = cleaning.imputed_age(raw).collect()[0]["imputed_age"]
    assert not math.isnan(age)
    assert len(clean) == 5 and "2019-05-01" not in {r["Date"] for r in clean}
    filled = [r["Age"] for r in clean if r["Date"] == "2019-03-03"]
    assert len(filled) == 2 and all(a == pytest.approx(age) for a in filled)
