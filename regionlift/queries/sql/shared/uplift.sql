test_base::DOUBLE * control_flight / nullif(control_base, 0) AS expected,
test_flight - expected AS incremental,
test_flight / nullif(expected, 0) - 1 AS uplift
