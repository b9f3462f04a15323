-- Distinct houses, categories, sub-categories and risk grades; code digit counts; smallest and largest code.
SELECT DISTINCT 'fund_house' AS facet, fund_house AS value FROM fund_master WHERE fund_house IS NOT NULL
UNION ALL SELECT DISTINCT 'category', category FROM fund_master WHERE category IS NOT NULL
UNION ALL SELECT DISTINCT 'sub_category', sub_category FROM fund_master WHERE sub_category IS NOT NULL
UNION ALL SELECT DISTINCT 'risk_category', risk_category FROM fund_master WHERE risk_category IS NOT NULL
UNION ALL SELECT DISTINCT 'code_length', CAST(length(CAST(abs(amfi_code) AS VARCHAR)) AS VARCHAR) FROM fund_master WHERE amfi_code IS NOT NULL
UNION ALL SELECT 'code_min', CAST(min(amfi_code) AS VARCHAR) FROM fund_master
UNION ALL SELECT 'code_max', CAST(max(amfi_code) AS VARCHAR) FROM fund_master
