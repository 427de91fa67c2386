SELECT * FROM ${listing_pairs}
WHERE article_ts > ${article_watermark} OR characteristic_ts > ${article_watermark}
