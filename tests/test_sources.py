"""Contract checks on made-up source files: conformance report, JSON Lines reading."""

import pytest

from retail_layers.plans.quality import contract_conformance
from retail_layers.sources.json_lines import read_consent_export
from retail_layers.sources.tables import ContractError


def test_conformance_reports_ok_missing_and_extra(spark, tmp_path, data_root):
    source = tmp_path / "raw"
    for name in ("contact_consents", "shopper_addresses", "receipts", "receipt_lines", "order_receipts",
                 "purchase_orders"):
        spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").write.parquet(str(source / f"{name}.parquet"))
    # made-up shopper export: lacks the marital code, carries an extra column
    spark.createDataFrame([("a", None, "F", 1.5)], "v_id_cli string, d_dt_nasc date, v_sx_cli string, extra double") \
        .write.parquet(str(source / "shoppers.parquet"))
    rows = {(r.table_name, r.column_name): (r.status, r.data_type)
            for r in contract_conformance(spark, str(source)).collect()}
    assert rows[("shoppers", "n_est_cvl")] == ("missing", None)
    assert rows[("shoppers", "extra")] == ("extra", "double")
    assert rows[("shoppers", "d_dt_nasc")] == ("ok", "date")
    assert rows[("receipts", "ts_ingest")] == ("extra", "timestamp")
    assert rows[("shopper_addresses", "n_sq_end")] == ("extra", "int")
    assert rows[("receipt_lines", "n_vlr_vd")] == ("ok", "decimal(18,2)")


def test_json_lines_infer_types_and_read_absent_keys_as_null(spark, tmp_path):
    path = tmp_path / "consents.json"
    # made-up consent lines; a null flag is left out of its object
    path.write_text('{"v_id_cli": "A b\\n", "b_push": true, "b_sms": false, "b_email": true, "b_call": false}\n'
                    '{"v_id_cli": "x", "b_push": false, "b_email": false, "b_call": true}\n')
    df = read_consent_export(spark, str(path))
    assert df.columns == ["v_id_cli", "b_push", "b_sms", "b_email", "b_call"]
    assert dict(df.dtypes)["b_sms"] == "boolean"
    rows = sorted(df.collect())
    assert rows[0].v_id_cli == "A b\n" and rows[1].b_sms is None


def test_json_lines_missing_key_everywhere_is_named(spark, tmp_path):
    path = tmp_path / "consents.json"
    path.write_text('{"v_id_cli": "x", "b_push": true, "b_sms": true, "b_email": true}\n')
    with pytest.raises(ContractError, match="b_call"):
        read_consent_export(spark, str(path))


def test_command_line_lists_and_runs_a_job(spark, data_root, tmp_path, capsys):
    from retail_layers.jobs import JOBS, main
    main(["--list"])
    listed = capsys.readouterr().out.splitlines()
    assert len(listed) == len(JOBS) and listed[0].startswith("clean_customers")
    out = str(tmp_path / "anonymous")
    main(["anonymous_sales", f"{data_root}/sf0.001", "--out", out])
    assert spark.read.parquet(out).count() == spark.read.parquet(
        f"{data_root}/sf0.001/receipts.parquet").filter("v_cli_cod IS NULL").count()


def test_sizing_keeps_partitions_near_the_target():
    from retail_layers.session import sizing_conf
    large = sizing_conf(100 * 2**40, 8000)
    assert int(large["spark.sql.shuffle.partitions"]) == 100 * 2**40 // (256 << 20)
    small = sizing_conf(50 << 20, 8)
    assert int(small["spark.sql.shuffle.partitions"]) == 24
