"""Printed layouts on made-up rows."""

from datetime import datetime
from decimal import Decimal

from cuadra.plans import printed
from cuadra.sources.warehouse import Warehouse


def test_layout(spark, scratch_dir):
    alerts = spark.createDataFrame(
        [(4, "Zapato Rojo", Decimal("0.50"), 475, 90, "OK", Decimal("1234567.5")), (6, "Zapato", None, None, None, "Sin datos", None)],
        "codproducto long, descripcion string, costo_usd decimal(10,2), costo_pesos long, stock int, alerta string, precio_oferta decimal(12,1)")
    leases = spark.createDataFrame(
        [(1, None, datetime(2001, 5, 3), None, 4321, 11, "COMPROMISO DE VENTA"), (2, 7, datetime(2010, 1, 1), datetime(2019, 12, 31), 3651, 9, "CLIENTE ANTIGUO")],
        "nro_propiedad long, numrut_cli long, fecini timestamp_ntz, fecter timestamp_ntz, dias long, annos int, clase string")
    wh = Warehouse(spark, scratch_dir)
    rows = {(r.informe, r.clave): r.campos for r in printed.write_printed_reports(wh, alerts, leases).collect()}
    assert rows["STOCK", 4] == ["4", "Zapato Rojo", "        0,50 USD", "       $475 PESOS", "     90", "OK", "     $1,234,568"]
    assert rows["STOCK", 6] == ["6", "Zapato", "    Sin registro", "     Sin registro", "Sin dat", "Sin datos", "            N/A"]
    assert rows["ARRIENDO", 1] == ["1", None, "              03.may.2001", printed.STILL_LET, "          4.321", "11", "      COMPROMISO DE VENTA"]
    assert rows["ARRIENDO", 2][3] == "31.dic.2019"
    assert wh.read_snapshot("informe_stock").count() == 2
