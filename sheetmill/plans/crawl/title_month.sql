-- uses: listing_titles
SELECT *, CAST(list_max(list_transform(
           ['1|một', '2|hai', '3|ba|quý i', '4|bốn|tư', '5|năm', '6|sáu|quý ii', '7|bảy', '8|tám', '9|chín|quý iii',
            '10|mười', '11|mười một', '12|mười hai|quý iv'],
           lambda tokens, n: if(regexp_matches(left(lower(title), -8), tokens), n, NULL)
       )) AS INT) AS title_month
FROM listing_titles
