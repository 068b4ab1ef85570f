-- The payments that the run of one date reported.
SELECT cuenta, no_disposicion, calificacion, monto, fecha_ejecucion
FROM saldos
WHERE tabla = 'fl_saldos_pago'
  AND fecha_ejecucion = DATE '{run_date}';
