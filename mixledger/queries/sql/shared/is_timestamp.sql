-- Whether the text <1> is a real time with a UTC offset.
(regexp_full_match(
    <1>, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:[0-5]\d)'
) AND TRY_CAST(left(<1>, 10) AS DATE) IS NOT NULL)
