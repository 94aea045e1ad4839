-- Every message with its rating or the stand-in, and the reason why it is no real rating.
WITH cut AS (
    SELECT *, string_split(rtrim(raw_line, ','), ',') AS f,
           regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS stars,
           regexp_extract(
               stars, '^([+-]?)0[xX]([0-9a-fA-F]*)\.?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[dDfF]?$',
               ['sign', 'whole', 'fraction', 'power']
           ) AS hex
    FROM rating_messages
), judged AS (
    SELECT *,
           CASE WHEN regexp_full_match(stars, '[+-]?NaN') THEN CAST('NaN' AS DOUBLE)
                WHEN regexp_full_match(stars, '[+-]?Infinity') THEN try_cast(stars AS DOUBLE)
                WHEN regexp_full_match(stars, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[dDfF]?')
                THEN try_cast(rtrim(stars, 'dDfF') AS DOUBLE)
                WHEN hex.whole || hex.fraction <> ''
                THEN if(hex.sign = '-', -1, 1)
                     * try_cast('0x' || hex.whole || hex.fraction AS BIGINT)
                     * pow(2, try_cast(hex.power AS INT) - 4 * length(hex.fraction))
           END AS number,
           CASE WHEN raw_line IS NULL THEN 'null_line'
                WHEN NOT contains(raw_line, ',') THEN 'no_comma'
                WHEN starts_with(raw_line, ',') THEN 'empty_reviewer'
                WHEN len(f) < 4 THEN 'too_few_fields'
                WHEN number IS NULL THEN 'bad_rating'
           END AS fault
    FROM cut
)
SELECT msg_id, topic, partition_id, msg_offset, raw_line,
       make_timestamp(epoch_us(arrived_at)) AS arrived,
       fault IS NOT NULL AS malformed,
       if(malformed, 'NA', f[1]) AS reviewer_id,
       if(malformed, 'NA', f[2]) AS asin,
       if(malformed, 0.0, number) AS overall,
       if(malformed, '0000', f[4]) AS unix_review_time,
       CASE WHEN regexp_full_match(unix_review_time, '[0-9]{1,10}')
            THEN make_timestamp(CAST(unix_review_time AS BIGINT) * 1000000)
       END AS review_date_time,
       coalesce(fault, CASE WHEN review_date_time IS NULL THEN 'bad_time' END) AS reason
FROM judged
