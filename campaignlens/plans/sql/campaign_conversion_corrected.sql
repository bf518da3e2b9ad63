SELECT * FROM campaign_conversion_corrected
