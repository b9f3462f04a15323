-- Scheme names trimmed, lower-cased, measured, shortened, labelled and split into words.
SELECT amfi_code, scheme_name,
    regexp_replace(scheme_name, '^\s+|\s+$', '', 'g') AS trimmed_name,
    lower(regexp_replace(scheme_name, '^\s+|\s+$', '', 'g')) AS name_key,
    CAST(length(scheme_name) AS INTEGER) AS name_length,
    substring(scheme_name, 1, 30) AS short_name,
    CAST(amfi_code AS VARCHAR) || ' - ' || substring(scheme_name, 1, 30) AS label,
    CAST(len(list_filter(string_split_regex(lower(scheme_name), '\s+'), lambda w: length(w) > 0)) AS INTEGER) AS n_words
FROM fund_master
