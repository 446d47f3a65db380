SELECT indicator_code, indicator_name, category, unit, is_higher_better FROM indicator_metadata
