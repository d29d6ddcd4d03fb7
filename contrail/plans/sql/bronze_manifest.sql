SELECT substr(path, 9) AS relative_path, (CASE WHEN (1048576) = 0 THEN NULL ELSE sign(length) * ((abs((length)::HUGEINT) * 200 + (1048576)) // (2 * (1048576)::HUGEINT)) / 100.0 END) AS size_mb FROM landing_files
  WHERE starts_with(path, 'landing/') AND lower(regexp_extract(path, '([^/]*)$', 1)) LIKE '%.csv'
