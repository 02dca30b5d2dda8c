SELECT count(*)::BIGINT AS images, count(image_bytes)::BIGINT AS written,
       count(*) FILTER (WHERE image_bytes IS NULL)::BIGINT AS skipped_null_bytes
FROM raw_images
