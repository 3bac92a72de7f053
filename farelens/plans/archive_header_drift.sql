-- Source header used per fare column, with archive counts and first and last release (reference SQL for archive_header_drift).
WITH members AS (
    SELECT archive, min(member_no) AS member_no FROM archive_lines
    WHERE lower(member) LIKE '%.csv' GROUP BY archive
), heads AS (
    SELECT l.archive,
           CAST(regexp_extract(l.archive, '_(\d{4})_q(\d+)_', 1) AS BIGINT) * 4
             + CAST(regexp_extract(l.archive, '_(\d{4})_q(\d+)_', 2) AS BIGINT) - 1 AS p,
           list_transform(string_split(l.line, ','),
                          lambda x: CASE WHEN x LIKE '"%"' AND length(x) >= 2
                                    THEN replace(x[2:length(x) - 1], '""', '"') ELSE x END) AS names
    FROM archive_lines l JOIN members m ON l.archive = m.archive AND l.member_no = m.member_no
    WHERE l.line_no = 1
), targets(target, aliases) AS (
    VALUES ('year', ['Year', 'YEAR']), ('quarter', ['Quarter', 'QUARTER']), ('origin', ['Origin', 'ORIGIN']),
           ('dest', ['Dest', 'DEST', 'OriginDest']), ('airline_id', ['AirlineID', 'AIRLINE_ID', 'OpCarrierID']),
           ('carrier', ['UniqueCarrier', 'UNIQUE_CARRIER', 'OpCarrier', 'Carrier']),
           ('mkt_fare_usd', ['MktFare', 'MKT_FARE', 'ItinFare', 'ITIN_FARE']),
           ('passengers', ['Passengers', 'PASSENGERS']),
           ('distance_miles', ['Distance', 'DISTANCE', 'MktDistance', 'MKT_DISTANCE'])
), used AS (
    SELECT t.target, list_filter(t.aliases, lambda a: list_contains(h.names, a))[1] AS source_header, h.p
    FROM heads h, targets t
)
SELECT target, source_header, count(*) AS archives,
       CAST(floor(min(p) / 4) AS BIGINT) AS first_year, CAST(min(p) % 4 + 1 AS BIGINT) AS first_quarter,
       CAST(floor(max(p) / 4) AS BIGINT) AS last_year, CAST(max(p) % 4 + 1 AS BIGINT) AS last_quarter
FROM used GROUP BY target, source_header
