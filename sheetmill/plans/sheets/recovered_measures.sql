-- uses: unparsed_measures
SELECT * EXCLUDE (kind, bare), TRY_CAST(CASE
           WHEN regexp_full_match(bare, '-?[0-9]+(\.[0-9]+)?') THEN bare
           WHEN regexp_full_match(bare, '-?([0-9]+|[0-9]{1,3}(\.[0-9]{3})+)(,[0-9]+)?')
               THEN replace(replace(bare, '.', ''), ',', '.')
       END AS DECIMAL(28, 6)) AS value
FROM (SELECT *, trim(regexp_replace(cell_text, '\(\*+\) *$', ''), ' ') AS bare FROM unparsed_measures)
WHERE value IS NOT NULL
