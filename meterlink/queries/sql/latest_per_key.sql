SELECT run_id, export_date, source_file, record_hash, record_key AS einheit_mastr_nummer,
       fields[2] AS lokation_mastr_nummer, fields[3] AS postleitzahl, fields[4] AS ort,
       fields[5] AS registrierungsdatum, fields[6] AS inbetriebnahmedatum,
       fields[7] AS bruttoleistung_raw, fields[8] AS nettonennleistung_raw,
       fields[9] AS zugeordnetewirkleistungwechselrichter_raw, fields[10] AS speicheramgleichenort,
       fields[11] AS namestromerzeugungseinheit, staged_rows
FROM winners WHERE dataset = 'einheiten_solar'
