SELECT passengerid, survived
FROM outcome_reports
WHERE passengerid IS NOT NULL AND survived IN (0, 1)
QUALIFY row_number() OVER (
  PARTITION BY passengerid ORDER BY reported_at DESC NULLS LAST, report_id DESC) = 1
