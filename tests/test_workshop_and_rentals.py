"""Workshop staff reports on ten seed mechanics (made-up staff; expected
rows worked out by hand), and band edges of the other reports."""

from decimal import Decimal

from pyspark.sql import functions as F

from cuadra.plans.cards import adjusted_amount
from cuadra.plans.clinic import scaled
from cuadra.plans.retail import amount_band, credit_classification
from cuadra.plans.workshop import salary_adjustment, tax_rebate

# Made-up seed staff: cod_mecanico, first name, middle name, surname, bonus,
# salary, tax, supervisor.
SEED_STAFF = [
    (460, "Jorge", "Pablo", "Soto", 5400000, 2759000, 223580, None),
    (467, "Pedro", "Jose", "Manriquez", None, 759000, 23980, None),
    (474, "Sandra", "Josefa", "Letelier", 0, 659000, 22358, 460),
    (481, "Felipe", "M.", "Vidal", None, 759000, 23580, 460),
    (488, "Jose", "Miguel", "Troncoso", None, 659000, 44580, 474),
    (495, "Juan", "Pablo", "Sánchez", None, 859000, 23380, 474),
    (502, "Carlos", "Felipe", "Soto", 0, 597000, 23580, 474),
    (509, "Alberto", "P.", "Cerda", None, 559000, 22380, 460),
    (516, "Alejandra", "Gabriela", "Infanti", None, 659000, 22380, 460),
    (523, "Roberto", "Patricio", "Gutierrez", None, 859000, 22380, 460),
]


def staff(spark, full_name: bool):
    df = spark.createDataFrame(
        SEED_STAFF,
        "cod_mecanico bigint, pnombre string, snombre string, apaterno string, bono bigint, sueldo bigint, "
        "impuesto bigint, supervisor bigint",
    )
    parts = ["pnombre", "snombre", "apaterno"] if full_name else ["pnombre", "apaterno"]
    return df.withColumn("nombre", F.concat_ws(" ", *parts))


def test_tax_rebate_seed_rows(spark):
    rows = tax_rebate(staff(spark, False), name_order="apaterno").collect()
    assert [(r.cod_mecanico, r.nombre, r.impuesto_rebajado, r.sueldo_neto) for r in rows] == [
        (467, "Pedro Manriquez", Decimal("19184.0"), Decimal("739816.0")),
        (481, "Felipe Vidal", Decimal("18864.0"), Decimal("740136.0")),
        (495, "Juan Sánchez", Decimal("18704.0"), Decimal("840296.0")),
        (509, "Alberto Cerda", Decimal("17904.0"), Decimal("541096.0")),
        (523, "Roberto Gutierrez", Decimal("17904.0"), Decimal("841096.0")),
        (516, "Alejandra Infanti", Decimal("17904.0"), Decimal("641096.0")),
    ]


def test_salary_adjustment_seed_rows(spark):
    rows = salary_adjustment(staff(spark, True)).collect()
    assert [(r.cod_mecanico, int(r.aumento), int(r.sueldo_nuevo)) for r in rows] == [
        (474, 32950, 691950), (488, 32950, 691950), (516, 32950, 691950), (467, 37950, 796950),
        (481, 37950, 796950), (523, 42950, 901950), (495, 42950, 901950), (460, 137950, 2896950),
    ]


def test_amount_bands(spark):
    df = spark.createDataFrame([(50000,), (50001,), (100001,), (-1,), (None,)], "neto bigint")
    assert [r[0] for r in df.select(amount_band(F.col("neto"))).collect()] == ["BAJO", "MEDIO", "ALTO", "ALTO", "ALTO"]


def test_credit_ratio_bands(spark):
    # Made-up clients with balance/credit ratios 0.49, 0.5, 0.8, 0.81 and NULL.
    rows = [(str(i), "x", None, "A", 100, s, None) for i, s in enumerate([49, 50, 80, 81, None])]
    df = spark.createDataFrame(rows, "rutcliente string, nombre string, telefono bigint, estado string, "
                                     "credito bigint, saldo bigint, mail string")
    got = [r.clase for r in credit_classification(df).orderBy("rut").collect()]
    assert got == ["BUENO", "REGULAR", "REGULAR", "CRITICO", "CRITICO"]


def test_cost_and_card_bands(spark):
    costs = spark.createDataFrame([(14999,), (15000,), (25000,), (25001,)], "c bigint")
    raised = costs.select(
        F.when(F.col("c").between(15000, 25000), scaled(F.col("c"), "1.15"))
        .when(F.col("c") > 25000, scaled(F.col("c"), "1.20")).otherwise(F.col("c"))
    ).collect()
    assert [r[0] for r in raised] == [14999, 17250, 28750, 30001]
    amounts = spark.createDataFrame([(a,) for a in [199999, 200000, 300000, 300001, 500000, 500001]], "m bigint")
    got = [r[0] for r in amounts.select(adjusted_amount(F.col("m"))).collect()]
    assert got == [None, 210000, 315000, 321001, 535000, 500001]
