-- Income statements melted over the year columns, NULL cells kept.
SELECT symbol, chi_tieu AS Metrics, substr(variable, 2) AS variable, value
FROM (
    UNPIVOT (SELECT symbol, chi_tieu, y2018, y2019, y2020, y2021, y2022, y2023, y2024
             FROM finance_reports WHERE report_type = 'IncomeStatement')
    ON y2018, y2019, y2020, y2021, y2022, y2023, y2024
    INTO NAME variable VALUE value
) u
UNION ALL
SELECT symbol, chi_tieu, '2018', NULL FROM finance_reports WHERE report_type = 'IncomeStatement' AND y2018 IS NULL
UNION ALL
SELECT symbol, chi_tieu, '2019', NULL FROM finance_reports WHERE report_type = 'IncomeStatement' AND y2019 IS NULL
UNION ALL
SELECT symbol, chi_tieu, '2020', NULL FROM finance_reports WHERE report_type = 'IncomeStatement' AND y2020 IS NULL
UNION ALL
SELECT symbol, chi_tieu, '2021', NULL FROM finance_reports WHERE report_type = 'IncomeStatement' AND y2021 IS NULL
UNION ALL
SELECT symbol, chi_tieu, '2022', NULL FROM finance_reports WHERE report_type = 'IncomeStatement' AND y2022 IS NULL
UNION ALL
SELECT symbol, chi_tieu, '2023', NULL FROM finance_reports WHERE report_type = 'IncomeStatement' AND y2023 IS NULL
UNION ALL
SELECT symbol, chi_tieu, '2024', NULL FROM finance_reports WHERE report_type = 'IncomeStatement' AND y2024 IS NULL
