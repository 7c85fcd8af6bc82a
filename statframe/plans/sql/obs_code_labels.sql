-- needs: obs_latest
SELECT o.dataflow, o.ref_area, o.activity, o.indicator, o.time_period, o.obs_value, a.label AS area_label, c.label AS activity_label
FROM obs_latest o
LEFT JOIN (SELECT DISTINCT code, label FROM code_items WHERE codelist = 'CL_AREA') a ON a.code = o.ref_area
LEFT JOIN (SELECT DISTINCT code, label FROM code_items WHERE codelist = 'CL_ACTIVITY') c ON c.code = o.activity
