CASE WHEN regexp_full_match(
            time_text, ' *[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} ([01]?[0-9]|2[0-3])(:[0-5]?[0-9]){2}(\.[0-9]+)? *')
          AND NOT starts_with(trim(time_text), '0000')
     THEN try_strptime(split_part(trim(time_text), '.', 1), '%Y-%m-%d %H:%M:%S') END
