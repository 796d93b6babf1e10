-- uses: label_uses
SELECT label_key, count(*) AS uses, (SELECT count(*) FROM label_uses) AS total_uses
FROM label_uses GROUP BY label_key HAVING count(*) >= 0.005 * (SELECT count(*) FROM label_uses)
