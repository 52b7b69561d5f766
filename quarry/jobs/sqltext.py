"""SQL fragments shared by the DuckDB statements that restate the jobs' results."""


def trim_sql(col: str) -> str:
    """Strip leading and trailing Unicode white space in DuckDB."""
    return f"regexp_replace({col}, '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g')"


def day_sql(col: str) -> str:
    """Parse report date text in the accepted layouts to DATE in DuckDB; NULL otherwise."""
    t = trim_sql(col)
    return (
        "try_strptime(CASE "
        f"WHEN regexp_full_match({t}, '\\d{{4}}-\\d{{2}}-\\d{{2}}( 00:00:00)?') THEN substr({t}, 1, 10) "
        f"WHEN regexp_full_match({t}, '\\d{{1,2}}/\\d{{1,2}}/\\d{{2}}') THEN "
        f"'20' || split_part({t}, '/', 3) || '-' || lpad(split_part({t}, '/', 1), 2, '0') || '-' "
        f"|| lpad(split_part({t}, '/', 2), 2, '0') "
        f"WHEN regexp_full_match({t}, '\\d{{2}}/\\d{{2}}/\\d{{4}}') THEN "
        f"split_part({t}, '/', 3) || '-' || split_part({t}, '/', 1) || '-' || split_part({t}, '/', 2) "
        "END, '%Y-%m-%d')::DATE"
    )


def current_reports_sql() -> str:
    """Current case rows per uid and parsed day, the latest restatement winning."""
    return f"""
    SELECT * EXCLUDE (_rn) FROM (
      SELECT *, row_number() OVER (
        PARTITION BY uid, date
        ORDER BY last_update DESC NULLS LAST, confirmed DESC NULLS LAST,
                 deaths DESC NULLS LAST, recovered DESC NULLS LAST, active DESC NULLS LAST,
                 population DESC NULLS LAST, country DESC NULLS LAST, iso_code DESC NULLS LAST,
                 province DESC NULLS LAST, admin2 DESC NULLS LAST, report_date DESC NULLS LAST) AS _rn
      FROM (SELECT *, {day_sql('report_date')} AS date FROM case_reports)
      WHERE uid IS NOT NULL AND date IS NOT NULL)
    WHERE _rn = 1"""
