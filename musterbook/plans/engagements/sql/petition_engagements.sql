SELECT <<linked_person: signer>>, 'petitions' AS engagement_type, campaign_name AS engagement_desc,
    <<month_day_year: first_associated_date>> AS engagement_date
FROM (SELECT DISTINCT signer, campaign_name, first_associated_date FROM flatten_grouped_report)
LEFT JOIN roster_build ON full_name = signer
